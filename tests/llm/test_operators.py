"""Corpus operators against brute force, on rows that the tests build."""

import base64
import collections
import hashlib
import math
import os
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from kpiforge.llm import (
    decontamination,
    fingerprints,
    language_id,
    ngram_scoring,
    repeated_spans,
    secrets,
    simhash,
    source_mix,
    token_counts,
    web_archive,
)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def none_of(docs):
    return docs.where("false")


def test_token_counts_and_prefixes_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    got = by_id(token_counts.token_counts(docs, path, limit=100))
    for i, t in enumerate(texts):
        assert (got[i].n_bytes, got[i].n_tokens) == (len((t or "").encode()), count(t or ""))
        assert got[i].over_limit == (count(t or "") > 100)
    some = by_id(token_counts.token_counts(docs.where("doc_id in (0, 3, 5, 12, 15)"), path, prefixes=True))
    for i, row in some.items():
        t = texts[i] or ""
        assert row.prefix_tokens == [count(t[:k]) for k in range(len(t) + 1)]
    assert token_counts.token_counts(none_of(docs), path).count() == 0


def test_mix_meets_targets_and_repeats_itself(docs, texts):
    got = by_id(source_mix.mix_sources(docs))
    assert got == by_id(source_mix.mix_sources(docs))
    assert len(got) == len(texts)
    taken = collections.Counter()
    for i, t in enumerate(texts):
        assert got[i]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
        assert 0 <= got[i].taken <= 2 * got[i]["size"]
        taken[None if i == 3 else f"s{i % 3}"] += got[i].taken
    for i in range(len(texts)):
        source = None if i == 3 else f"s{i % 3}"
        assert got[i].target <= 2 * got[i].source_size
        # A subset can miss the target by less than the largest document.
        assert abs(taken[source] - got[i].target) <= 4000
    assert source_mix.mix_sources(none_of(docs)).count() == 0


def test_budget_is_met_exactly_where_sizes_allow():
    sizes, counts = np.array([3, 5, 11]), np.array([4, 4, 4])
    possible = {3 * a + 5 * b + 11 * c for a in range(5) for b in range(5) for c in range(5)}
    for budget in range(80):
        taken = source_mix.fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        words = int((taken * sizes).sum())
        assert words <= budget and (budget not in possible or budget - words <= 3)


def test_simhash_links_and_components_equal_brute_force(spark, docs, texts):
    got = by_id(simhash.near_duplicates(docs))
    prints = {}
    for i, t in enumerate(texts):
        w = (t or "").encode().lower().split()
        grams = [b" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert got[i].fingerprint == f"{prints[i]:016x}"
    assert_components({i: r.component_id for i, r in got.items()}, prints)
    assert simhash.near_duplicates(none_of(docs)).count() == 0


def assert_components(found, prints):
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    assert found == {i: top(i) for i in prints}


def test_crowded_keys_and_long_chains_keep_every_link(spark):
    random = np.random.default_rng(3)
    centre = int(random.integers(1 << 62))
    crowd = [centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in random.integers(0, 20, (150, 2))]
    chain, at = [], 5
    for k in range(0, 60, 2):
        at ^= 3 << k
        chain.append(at)
    prints = dict(enumerate(dict.fromkeys(crowd + chain)))
    df = spark.createDataFrame([(p,) for p in prints.values()], "print long")
    roots = {r.node: r.root for r in simhash.components(simhash.near_links(df, 2)).collect()}
    groups = collections.defaultdict(list)
    for i, p in prints.items():
        groups[roots.get(p, p)].append(i)
    assert_components({i: min(g) for g in groups.values() for i in g}, prints)


def test_benchmark_hits_equal_brute_force(spark, docs, texts, monkeypatch):
    items = [(1, texts[11][200:700]), (2, texts[12]), (10, texts[12]), (3, "One WORD"), (4, None), (5, "!"), (None, texts[6])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add("" if i is None else str(i))
    for size in (32 << 20, 1):  # all passages at once, and few per pass
        got = by_id(decontamination.benchmark_hits(docs, benchmark, block_bytes=size))
        for i, t in enumerate(texts):
            w, hit, named = words(t), set(), set()
            for n in {len(x) for x in windows}:
                for k in range(len(w) - n + 1):
                    if tuple(w[k : k + n]) in windows:
                        hit |= set(range(k, k + n))
                        named |= windows[tuple(w[k : k + n])]
            digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
            assert tuple(got[i])[1:] == (len(w), len(hit), len(named), digest, bool(hit) and 20 * len(hit) >= len(w))
    assert decontamination.benchmark_hits(docs, none_of(benchmark)).where("n_hit > 0").count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Made-up languages: each has its own syllables.
    syllables = {"aa": ["tha", "ing", "wer"], "bb": ["sch", "ung", "ei"], "cc": ["eau", "oix", "ment"]}
    rows = []
    for i in range(120):
        lang = list(syllables)[i % 3]
        s = syllables[lang]
        rows.append((i, " ".join(s[(i + k) % 3] + s[(i * k) % 3] for k in range(5 + i)), lang))
    rows += [(900, None, "aa"), (901, "123 ?", "bb"), (902, "thaing", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(language_id.identify(docs, F.col("doc_id") % 4 == 2))
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:120])
    assert all(0 <= r.score <= 1 for r in got.values())
    assert (got[900].lang_pred, got[901].lang_pred, got[902].lang_pred) == ("und", "und", "aa")
    assert language_id.identify(none_of(docs), F.lit(False)).count() == 0


@pytest.mark.parametrize("one_in", [4_000_000, 50, 1])  # all, some and no words sent to the workers
def test_base_scores_are_exact_and_the_model_knows_its_texts(docs, texts, monkeypatch, one_in):
    monkeypatch.setattr(ngram_scoring, "COMMON_ONE_IN", one_in)
    got = by_id(ngram_scoring.score(docs, F.col("doc_id") % 5 == 0))
    tokens = [[*(t or "").encode().lower().split(), b"END"] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert got[11].score > got[11].base_score
    assert all(r.n_known == 0 for r in ngram_scoring.score(docs, F.lit(True)).collect())


def test_scores_do_not_depend_on_where_the_filter_lies(docs):
    whole = by_id(ngram_scoring.score(docs, F.col("doc_id") % 5 == 0))
    by_slice = by_id(ngram_scoring.score(docs, F.col("doc_id") % 5 == 0, filter_bytes=128))
    assert len(by_slice) == len(whole)
    for i, row in whole.items():
        assert tuple(by_slice[i]) == pytest.approx(tuple(row))


def test_filter_never_loses_an_ngram():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64))
    levels = np.arange(len(keys)) % 9 + 1
    bits = np.zeros(8 * 40_000, bool)
    for level in range(1, 10):
        for place in ngram_scoring._places(ngram_scoring._key(keys[levels >= level]), 2, level, len(bits)):
            bits[place.astype(np.int64)] = True
    parts = [np.packbits(bits, bitorder="little")] * 2
    held = ngram_scoring.CountFilter(1, parts)
    assert (held.counts(keys, 2) >= ngram_scoring.count_of(levels)).all()


@pytest.mark.parametrize("without_id", [None, 6, 9])
def test_repeated_passages_equal_brute_force(docs, texts, without_id):
    named = docs.withColumn("doc_id", F.when(~F.col("doc_id").eqNullSafe(F.lit(without_id)), F.col("doc_id")))
    for length in (40, 400):
        got = by_id(repeated_spans.remove_repeats(named, length))
        if without_id is not None:
            got[without_id] = got.pop(None)
        data = [(t or "").encode() for t in texts]
        seen = collections.Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
        for i, d in enumerate(data):
            gone = np.zeros(len(d), bool)
            for k in range(len(d) - length + 1):
                if seen[d[k : k + length]] > 1:
                    gone[k : k + length] = True
            kept = bytes(np.frombuffer(d, np.uint8)[~gone])
            assert (got[i].n_bytes, got[i].n_removed) == (len(d), int(gone.sum()))
            assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
            assert got[i].n_spans == int((np.diff(gone.astype(int), prepend=0) == 1).sum())
    assert repeated_spans.remove_repeats(none_of(docs)).count() == 0


def test_crowded_passages_are_dealt_out_with_the_same_result(docs, monkeypatch):
    whole = by_id(repeated_spans.remove_repeats(docs, 40))
    monkeypatch.setattr(repeated_spans, "RUNS_TOGETHER", 1)
    assert by_id(repeated_spans.remove_repeats(docs, 40)) == whole


def test_archives_keep_each_payload_once(spark, scratch):
    html = ["<p>é</p>", None, "", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n\r\nb", "<p>é</p>", "x" * 70_000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i} b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = by_id(web_archive.archive_pages(pages, scratch + "/archives"), "page_id")
    for i, h in enumerate(html):
        data = (h or "").encode()
        last = max(k for k, other in enumerate(html) if (other or "") == (h or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert tuple(got[i]) == (i, len(data), digest, *(("response", None) if last == i else ("revisit", last)))
    back = web_archive.read_archive(spark, scratch + "/archives/captured", payloads=True)
    assert {r.page_id: r.html for r in back.collect()} == {i: h or "" for i, h in enumerate(html)}


def test_archives_keep_every_payload_of_repeated_and_missing_ids(spark, scratch):
    rows = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (3, "b"), (None, "a"), (None, "d"), (None, "e"), (None, "e"), (-1, "f")]
    pages = spark.createDataFrame([(i, "http://a/", h) for i, h in rows], "page_id long, url string, html string")
    got = web_archive.archive_pages(pages, scratch + "/odd-archives").collect()
    name = {base64.b32encode(hashlib.sha1(h.encode()).digest()).decode(): h for _, h in rows}
    target = {(1, "a"): 2, (1, "b"): 3, (None, "a"): 2}
    expected = [(i, h, target.get((i, h))) for i, h in rows]
    assert collections.Counter((r.page_id, name[r.payload_digest], r.refers_to) for r in got) == collections.Counter(expected)
    kept = web_archive.read_archive(spark, scratch + "/odd-archives/pages", payloads=True).where("record_type = 'response'")
    assert {r.html for r in kept.collect()} == set("abcdef")


def test_secrets_are_found_and_redacted(spark):
    # Credentials and card numbers below are made up for this test.
    rows = [(i, f"some words password=ab{i:02d}cd77ef90{i:02d}xy then text", "src/app") for i in range(30)]
    rows += [(100 + i, f"pay with 44325073790355{i:02d} or call", "src/app") for i in range(30)]
    rows += [(200, None, None), (201, "", "x"), (202, "nothing here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.scan(docs)
    assert {r.doc_id for r in found.where("is_secret").collect()} == set(range(30))
    clean = by_id(secrets.redact(docs, found))
    assert clean[7].text == "some words password=[SECRET] then text"
    assert clean[101].text == rows[31][1] and clean[200].text is None and len(clean) == len(rows)
    assert secrets.scan(none_of(docs)).count() == 0


def test_keys_count_as_secrets_whatever_their_last_character(spark):
    # Keys made up for this test: digests of numbers, assigned as tokens; half of them end in a digit.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    rows = [(i, f'quiet river token = "{k}" under paper') for i, k in enumerate(keys)]
    rows += [(100 + i, f"call 44325073790355{i:02d} about the quiet river") for i in range(40)]
    found = secrets.scan(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.where("is_secret").collect()} == set(range(40))


def test_rare_secrets_are_learnt_among_many_harmless_values(spark):
    # Credentials and card numbers below are made up for this test.
    rows = [(i, f"some words password=ab{i:02d}cd77ef90{i:02d}xy then text") for i in range(5)]
    rows += [(100 + i, f"pay with 4432507379{i:06d} or call") for i in range(400)]
    rows += [(1000 + i, "pay with 4432507379999999 or call") for i in range(400)]
    rows += [(2000 + i, f"pay with 44325073790355x{i} or call") for i in range(9)]
    found = secrets.scan(spark.createDataFrame(rows, "doc_id long, text string"), training_rows=20)
    assert {r.doc_id for r in found.where("is_secret").collect()} == set(range(5))


def test_without_known_secrets_unproven_values_stay(spark):
    # Card numbers made up for this test.
    rows = [(i, f"see catalogue/garden-chair-{i:02d}/blue or call 44325073790355{i:02d}") for i in range(20)]
    for texts in (rows, [(i, t.split(" or ")[0]) for i, t in rows]):
        found = secrets.scan(spark.createDataFrame(texts, "doc_id long, text string"))
        assert found.count() >= 20 and found.where("is_secret").count() == 0


def test_long_values_are_found_whole(spark):
    # Keys made up for this test.
    key = "".join(base64.b64encode(hashlib.sha512(str(i).encode()).digest()).decode().strip("=") for i in range(24))
    path = "/".join(["garden"] * 20)
    texts = [f'token = "{key}" end', f"see {path}/{key[:40]}7 end", f"{path}_token={key}.{key} end", "x" * 300_000 + " " + "pass" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.start, r.length) for r in secrets.candidates(docs).collect()}
    assert found == {(0, 9, len(key)), (1, 4, len(path) + 42), (2, len(path) + 7, 2 * len(key) + 1)}


def test_pipeline_keeps_documents_with_missing_and_repeated_ids(spark, scratch):
    # Texts, keys among them, are made up for this test.
    text = {c: " ".join(hashlib.sha1(f"{c}{k}".encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop")) for k in range(60)) for c in "abcdefg"}
    key = "password=ab12cd77ef9034xy"
    rows = [(None, text["a"]), (None, text["b"]), (None, text["c"] + " " + key), (1, text["c"] + " " + key), (1, text["d"]), (1, text["d"])]
    rows += [(2, text["e"]), (2, text["f"] + " " + key), (None, text["g"]), (3, text["g"])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    folder = scratch + "/odd-ids"
    spark.createDataFrame([(1, text["e"])], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    kept = {(r.doc_id, r.text[:9]) for r in unique.collect()}
    named = {(None, "a"), (None, "b"), (1, "c"), (1, "d"), (2, "e"), (2, "f"), (3, "g")}
    assert {(i, text[c][:9]) for i, c in named} == kept and unique.count() == 7
    clean = corpus_pipeline.drop_benchmark_copies(spark, unique, folder)
    assert clean.count() == 6 and clean.where(F.col("text") == text["e"]).count() == 0
    redacted = corpus_pipeline.redact_secrets(spark, clean, folder)
    expected = {t.replace(key, "password=[SECRET]") for t in (r.text for r in clean.collect())}
    assert {r.text for r in redacted.collect()} == expected
    mixed = corpus_pipeline.mix_by_source(spark, redacted.unionByName(redacted), folder)
    assert mixed.count() == 12 and {r.text for r in mixed.collect()} == expected


def test_dictionary_holds_the_words_that_texts_use_often(spark):
    rows = [("River river, RIVER été",), ("été on 12 lone",), (None,), ("",)]
    docs = spark.createDataFrame(rows, "text string")
    assert secrets.common_words(docs, one_in=3) == {"river", "été"}
    assert secrets.common_words(docs) == {"river", "été", "lone"}
    assert secrets.common_words(none_of(docs)) == frozenset()
    share = secrets.FEATURES.index("dictionary_share")
    assert secrets.describe("river12delta", "", "", "", frozenset({"river"}), False)[share] == 5 / 12


def test_likeness_of_texts_by_their_fingerprints(spark, texts):
    rows = [(i, t, (t or "")[: len(t or "") // 2] + "zz", texts[i - 1]) for i, t in enumerate(texts)]
    pairs = spark.createDataFrame(rows, "doc_id long, text string, half string, before string")
    got = by_id(fingerprints.compare(pairs, "text", ["half", "before"]))
    assert got[7].fingerprint == got[6].fingerprint == got[7].before_fingerprint and got[7].near_before == 1
    assert all(0.3 < got[i].near_half < 0.7 for i in (6, 9)) and got[12].near_before < 0.2
    assert got[1].near_before == 1 and got[1].fingerprint == ""  # an empty text after a NULL one
    assert fingerprints.compare(none_of(pairs), "text", ["half"]).count() == 0


def test_winnowing_keeps_the_rightmost_least_hash_of_every_window(docs, texts):
    marked = fingerprints.with_marks(docs.select("doc_id", "text"), "text", "marks", gram=4, window=8)
    rows = by_id(marked.select("doc_id", fingerprints.positions("marks").alias("at"), fingerprints.hashes("marks").alias("hashes")))
    for i in (6, 9, 11):
        at = rows[i]["at"]
        assert at == sorted(at) and max(np.diff(at)) <= 8 and at[0] < 8
    # Text 9 holds all of text 6, so their windows share hashes.
    assert len(set(rows[6].hashes) & set(rows[9].hashes)) >= 0.8 * len(set(rows[6].hashes))
    same = fingerprints.with_marks(docs.select("doc_id", F.repeat(F.lit("same "), 40).alias("text")), "text", "marks", gram=4, window=8)
    # Equal hashes: each window keeps its last.
    assert same.select(fingerprints.positions("marks").alias("at")).first()["at"] == list(range(7, 37))


def test_kept_hashes_equal_plain_winnowing(spark, texts):
    def plain(text, gram, window):
        units = re.findall("[a-z0-9\u00df-\u024f]{1,4}|[^\x20\x09-\x0d]", (text or "").lower())
        runs = []
        for i in range(len(units) - gram + 1):
            parts = [xxhash.xxh64_intdigest(u, 42) for u in units[i : i + gram]]
            turn = 7
            while len(parts) > 1:  # neighbours are joined, the left one turned
                parts = [((a << turn | a >> (64 - turn)) & (2**64 - 1)) ^ b for a, b in zip(parts[::2], parts[1::2], strict=True)]
                turn *= 2
            runs.append(parts[0] & 0xFFFFFFFF)
        if len(runs) < 4 * window:
            return list(enumerate(runs))
        return sorted({max((-runs[k], k) for k in range(i, i + window))[::-1] for i in range(len(runs) - window + 1)})

    more = [*texts, "\u6771\u4eac\u306f\u65e5\u672c\u306e\u9996\u90fd\u3067\u3059\u3002" * 9, "x=1;y=[2,3];" * 20]
    rows = spark.createDataFrame(list(enumerate(more)), "doc_id long, text string")
    marked = by_id(fingerprints.with_marks(rows, "text", "marks", gram=4, window=8).select("doc_id", "marks"))
    for i, text in enumerate(more):
        found = [(fingerprints.LAST_POSITION - (m & fingerprints.LAST_POSITION), m >> 31) for m in marked[i].marks]
        expected = [(at, abs(h)) for at, h in plain(text, 4, 8)]
        if expected or not (text or "").strip():
            assert found == expected, i


def test_short_texts_and_scripts_without_blanks_share_their_unchanged_half(spark):
    sentences = ["Copper lanterns hang over the quiet harbour.", "\u6771\u4eac\u306f\u65e5\u672c\u306e\u9996\u90fd\u3067\u3059\u3002\u4eba\u53e3\u306f\u591a\u3044\u3002", "let total=price*count+shipping;return total", "one two three four five six seven"]
    rows = [(t, t[: (len(t) + 1) // 2] + sentences[i - 1][: len(t) // 2]) for i, t in enumerate(sentences)]
    found = fingerprints.compare(spark.createDataFrame(rows, "text string, edited string"), "text", ["edited"]).collect()
    assert all(0 < r.near_edited < 1 for r in found)


def test_long_repetitive_texts_are_sorted_in_bounded_memory(monkeypatch):
    draw = np.random.default_rng(1)
    pieces = [b"a" * 3000, b"ab" * 900 + b"a", bytes(draw.integers(97, 99, 2500, np.uint8)), b"a" * 40, b"abc" * 700]
    expected = [w.tolist() for w in repeated_spans.repeated_windows(pieces, 100)]
    monkeypatch.setattr(repeated_spans, "KEY_BYTES", 0)
    for length in (100, 8, 13):
        found = [w.tolist() for w in repeated_spans.repeated_windows(pieces, length)]
        if length == 100:
            assert found == expected
        windows = collections.Counter(p[i : i + length] for p in pieces for i in range(len(p) - length + 1))
        assert found == [[windows[p[i : i + length]] > 1 for i in range(len(p) - length + 1)] for p in pieces]


def test_budget_with_a_very_long_document_is_fitted_fast():
    sizes = np.array([*range(1, 400), 2_000_000])
    counts = np.array([*[5] * 399, 3])
    started = time.monotonic()
    for budget in (3_000_000, 5_999_999, 2_100_001):
        words = int((source_mix.fit_budget(sizes, counts, budget) * sizes).sum())
        assert words <= budget and (budget - words <= 1 or words % 2_000_000 == 399 * 200 * 5)
    assert time.monotonic() - started < 5


def test_large_pages_get_files_of_their_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "FILES", {"small": (1000, 3), "large": (3_000_000, 2), "huge": (1 << 31, 1)})
    # Made-up pages of up to 5 MB; 5 and 9 repeat each other.
    html = {i: "<p>" + chr(97 + i) * (i * 10) for i in range(5)} | {5: "x" * 5_000_000, 6: "y" * 2_000_000, 7: "z" * 2000, 8: None, 9: "x" * 5_000_000}
    pages = spark.createDataFrame([(i, f"http://e.example/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    found = {r.page_id: r for r in web_archive.archive_pages(pages, str(tmp_path / "a")).collect()}
    assert {i: r.payload_bytes for i, r in found.items()} == {i: len(h or "") for i, h in html.items()}
    assert {i: r.refers_to for i, r in found.items() if r.refers_to is not None} == {5: 9}

"""Spelling variants against comparing every two words."""

import collections
import random
import re

from kpiforge.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def invented_words(n, letters, seed):
    """Made-up words and misspellings of them, with occurrences; many have the same letters."""
    draw = random.Random(seed)
    words = {}
    while len(words) < n:
        word = "".join(draw.choices(letters, k=draw.randint(6, 9)))
        words[word] = draw.choice([5, 30, 31, 800])
        at = draw.randrange(len(word))
        words[draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice(letters) + word[at:], word[:at] + "é" + word[at + 1 :]])] = draw.choice([5, 6, 150])
    return words


def assert_variants(found, words):
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    best = {a: min(near[a], key=lambda b: (-words[b], b)) for a in words if near[a]}
    form = {a: b for a, b in best.items() if words[b] >= 5 * words[a]}
    assert len(found) == len(words)
    for row in found:
        root = row.word
        while root in form:
            root = form[root]
        expected = form.get(row.word)
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (expected, root, words[row.word], len(near[row.word]), words.get(expected))


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    # Small parts and leaves, so that the search goes through many branches and tasks.
    monkeypatch.setattr(spelling, "PART_WORDS", 100)
    for letters, seed in (("aeinrst", 1), ("ab", 2)):
        words = invented_words(700 if seed == 1 else 150, letters, seed) | {"a" * 3000: 7, "a" * 2999: 70}
        table = spark.createDataFrame([(w, n, "clash") for w, n in words.items()], "word string, n long, root string").repartition(4)
        assert_variants(spelling.group_variants(table).collect(), words)


def test_search_finds_each_pair_once():
    words = list(invented_words(900, "abcdq", 3))
    entry, word = spelling.Trie(words).near(words)
    found = [frozenset((words[a], words[b])) for a, b in zip(entry, word, strict=True) if one_edit(words[a], words[b])]
    assert len(found) == len(set(found))
    assert set(found) == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_words_of_texts(spark):
    texts = ["Garden garden GARDEN garden-garden Überfluß x1y" * 3, None, "", "lantern " * 50, "lantern " * 50]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "lantern", 1)], "doc_id long, text string, n int")
    expected = collections.Counter()
    for text in [*texts, "lantern"]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            expected["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    found = {r.word: r.n for r in spelling.word_counts(spelling.words_of(docs), least_n=2).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 2}
    assert spelling.group_variants(spelling.word_counts(spelling.words_of(docs.where("false")))).count() == 0

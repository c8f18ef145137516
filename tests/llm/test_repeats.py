"""Repeated passages by suffix trees, against plain loops over all words."""

from random import Random

import pytest

from shelfwise.llm import repeats


def removed(texts, window):
    """Places of the words that repeat a text with a smaller number."""
    first = {}
    for i, words in enumerate(texts):
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), i)
    return {
        i: {at + k for at in range(len(words) - window + 1) if first[tuple(words[at : at + window])] < i for k in range(window)}
        for i, words in enumerate(texts)
    }


def edited_copies(random, n):
    """Copies of one long text, each with a few words changed, cut out or put in."""
    base = [f"w{random.randrange(300)}" for _ in range(400)]
    texts = []
    for _ in range(n):
        words = list(base[random.randrange(100) : random.randrange(200, 401)])
        for _ in range(random.randrange(5)):
            at = random.randrange(len(words))
            words[at : at + random.randrange(2)] = random.choice([[], ["new"], ["\x01odd", "é"]])
        texts.append(words)
    return texts


# With groups of 100,000 suffixes no prefix is crowded, with 8 some grow, and with 1 they grow to whole windows.
@pytest.mark.parametrize("group_rows", [100_000, 8, 1])
def test_equals_plain_loops(spark, group_rows):
    random = Random(group_rows)
    texts = edited_copies(random, 40) + [["same"] * 90, ["same"] * 70, [], ["short"]]
    texts += [[random.choice("ab") for _ in range(60)] for _ in range(5)]
    random.shuffle(texts)
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")
    spans = repeats.repeated_spans(spark, rows, window=20, anchor=5, prefixes=(5, 12), group_rows=group_rows).collect()
    got = {i: set() for i in range(len(texts))}
    for doc, first, last in spans:
        got[doc].update(range(first, last + 20))
    assert got == removed(texts, 20)


def test_longest_earlier_equals_all_pairs():
    random = Random(5)
    for _ in range(300):
        n = random.randrange(1, 12)
        docs, depths = [random.randrange(6) for _ in range(n)], [random.randrange(9) for _ in range(n)]
        pairs = [[min(depths[min(i, j) + 1 : max(i, j) + 1]) for j in range(n) if docs[j] < docs[i]] for i in range(n)]
        assert repeats.longest_earlier(docs, depths) == [max(p, default=0) for p in pairs]


def test_shared_words():
    assert repeats.shared_words(b"a bc d ", b"a bc de ") == 2
    assert repeats.shared_words(b"a b ", b"a b c ") == 2 and repeats.shared_words(b"", b"a ") == 0

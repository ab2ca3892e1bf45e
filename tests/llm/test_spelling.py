"""Spelling variants against brute force on small made-up words."""

import random

from skillpanel.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words():
    """Short words of few letters, and long ones around the length where hashes take over."""
    rng = random.Random(5)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(4, 8))) for _ in range(200)}
    base = "".join(rng.choice("abc") for _ in range(spelling.SPELLED_OUT))
    for _ in range(40):
        word = list(rng.choice([base, base + "a", "a" * len(base), "a" * 300]))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "b", "é"])
        words.add("".join(word))
    return sorted(words)


def test_neighbours_are_all_words_one_letter_apart(spark):
    words = made_up_words()
    found = spelling.neighbours(spark.createDataFrame([(w, 3) for w in words], "word string, n long")).collect()
    assert len(found) == len({(r.word, r.near) for r in found})
    assert {(r.word, r.near) for r in found} == {(a, b) for a in words for b in words if one_apart(a, b)}


def test_forms_lead_to_the_most_frequent_word(spark):
    # Made-up words: ties go to the smaller one, chains are followed, rare and short ones drop out.
    counts = {"letters": 40, "lettars": 9, "lettarz": 3, "better": 8, "bettor": 8, "bettxr": 4, "words": 50, "wordz": 2, "the": 99}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert found.keys() == {"letters", "lettars", "lettarz", "better", "bettor", "bettxr", "words"}
    assert [found["lettarz"][c] for c in ("form", "root", "n", "n_near", "form_n")] == ["lettars", "letters", 3, 1, 9]
    assert [found["bettxr"][c] for c in ("form", "root", "n_near", "form_n")] == ["better", "better", 2, 8]
    assert [found["words"][c] for c in ("form", "root", "n_near", "form_n")] == [None, "words", 0, None]


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Éa-ÀB b", "x"), (2, None, "x"), (3, "", "x"), (None, "1 Z9", None)], "doc_id long, text string, word string")
    assert sorted(tuple(r) for r in spelling.words_of(docs).collect() if r.doc_id) == [(1, "b"), (1, "Àb"), (1, "Éa")]
    assert spelling.words_of(docs).count() == 4
    assert spelling.spelling_variants(spelling.words_of(docs.limit(0))).count() == 0

"""Corpus operators on small made-up texts with odd rows, against brute force."""

import io
import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skillpanel.llm import exact_dedup, fingerprints, licenses, mixing, packing, quality, repeats, sharding, simhash, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string"


def rows():
    """Made-up texts: null, empty, blank, repeated, near copies, very long."""
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 120)) for _ in range(12)]
    texts = [None, "", " \n", "one", *base, base[0], base[0].replace(" ", "  "), base[1] + " more", " ".join(base) * 3]
    return [(i, t, None, ["a", "b", None][i % 3], None, None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.mark.parametrize("job", [
    sharding.shard_documents, exact_dedup.exact_duplicates, licenses.license_labels, quality.score_documents,
    simhash.near_duplicate_groups, mixing.mixed_documents, packing.packed_documents, warc.archived_pages,
    repeats.repeated_document_passages,
])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_shards_are_gapless_and_grow_into_the_new_one(spark, folder):
    got = sharding.shard_documents(spark, folder).toPandas()
    assert len(got) == len(rows())
    assert ((got["grown_shard"] == got["shard"]) | (got["grown_shard"] == 8)).all()
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_exact_copies_survive_a_colliding_digest(docs):
    got = exact_dedup.exact_copies(docs, digest=lambda body: F.lit("same")).toPandas()
    body = {i: re.sub(r"\s", "", t or "") for i, t, *_ in rows()}
    for r in got.itertuples():
        assert r.group_size == sum(b == body[r.doc_id] for b in body.values())
    assert exact_dedup.drop_exact_copies(docs).count() == len(set(body.values()))


def test_near_groups_match_brute_force_also_in_split_shards(spark):
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(-(2**62), 2**62, 40)}
    prints |= {p ^ sum(1 << int(b) for b in rng.choice(60, 3, replace=False)) for p in list(prints) for _ in range(3)}
    wanted = {frozenset(p) for p in combinations(prints, 2) if ((p[0] ^ p[1]) % 2**64).bit_count() <= 4}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    for shard_rows in (20_000, 2):
        got = {frozenset((r.a, r.b)) for r in simhash.near_links(table, 4, shard_rows).collect()}
        assert got == wanted


def test_mix_comes_near_targets(spark, folder):
    got = mixing.mixed_documents(spark, folder).toPandas()
    assert len(got) == len(rows()) and (got["taken"] <= 3 * got["size"]).all()
    assert abs(got.drop_duplicates("target")["target"].sum() - got["size"].sum()) < 1


def test_mix_reaches_targets_as_near_as_whole_documents_can(spark):
    # Made-up sizes: many small sources, one with a document half as large as all of it, one without words.
    rng = np.random.default_rng(3)
    sizes = {"a": rng.integers(1, 900, 300), "b": rng.integers(1, 900, 12), "c": [500, *rng.integers(1, 60, 17)], "d": [0, 0], None: [7, 5, 3]}
    texts = [(s, "w " * int(n)) for s, all_ in sizes.items() for n in all_]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    got = mixing.mix(docs).toPandas()
    got["taken"] = got["size"] * got["copies"]
    for _, of in got.groupby("source", dropna=False):
        assert abs(of["taken"].sum() - of["target"].iloc[0]) <= max(2, 0.001 * of["target"].iloc[0]), of
    assert (got["copies"] <= mixing.MOST_COPIES).all()


def test_two_constraints_are_balanced_together(spark):
    cells = spark.createDataFrame([("a", "en", 60), ("a", "de", 40), ("b", "en", 70), ("b", "de", 30)], "source string, lang string, size long")
    targets = {
        "source": spark.createDataFrame([("a", 150.0), ("b", 50.0)], "source string, target double"),
        "lang": spark.createDataFrame([("en", 80.0), ("de", 120.0)], "lang string, target double"),
    }
    got = mixing.balance_rates(cells, targets).toPandas()
    got["taken"] = got["size"] * got["rate"]
    assert got.groupby("source")["taken"].sum().round(2).to_dict() == {"a": 150, "b": 50}
    assert got.groupby("lang")["taken"].sum().round(2).to_dict() == {"de": 120, "en": 80}
    # Entropy balancing keeps the odds between cells.
    rate = got.set_index(["source", "lang"])["rate"]
    assert abs(rate["a", "en"] * rate["b", "de"] / rate["a", "de"] / rate["b", "en"] - 1) < 1e-6


def test_packing_keeps_every_token_once(spark, folder):
    got = packing.packed_documents(spark, folder).toPandas().sort_values(["sequence_id", "offset"])
    assert got["doc_id"].nunique() == len(rows())
    for _, one in got.groupby("sequence_id"):
        ends = (one["offset"] + one["length"]).tolist()
        assert one["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY


def test_word_ids_equal_those_of_whole_texts():
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    texts = [
        "", "The end.", "It's HERS, isn't it?", "a.b,c;;; x\x1cy \x1f z\x85w", "Été, CAFE\u0301! ΟΔΟΣ, İ. x\u0301, ½. 12,5% a_b --",
        "<|endoftext|>, <|ENDOFTEXT|>. x<|endoftext|>", "'s 'll, don't.", "日本語。 5%%% \u3000 ok",
    ]
    for text in texts:
        wanted = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packing._known_words(packing.tokenizer_path()).text_ids(text), "<u4").tolist() == wanted, text


def edited_copies():
    """Made-up copies of one text, each with a few words changed, and runs of a single word."""
    rng = np.random.default_rng(11)
    base = [f"w{i}" for i in rng.integers(0, 300, 400)]
    texts = [" ".join(w if rng.random() > 0.02 else "changed" for w in base) for _ in range(40)]
    texts += ["a " * 130, "b " + "a " * 70 + " ".join(base[:45]), "c " + "a " * 90 + " ".join(base[:45]), "one text alone " * 30]
    return [(i, t) for i, t in enumerate(texts)]


def lines_over_and_over():
    """Made-up texts in which a line of a few words repeats, between and beside other words."""
    rng = np.random.default_rng(12)
    texts = []
    for period in (2, 3, 5, 8, 9, 20):
        line = [f"l{period}-{i}" for i in range(period)]
        for length in (50, 61, 75, 230, 400):
            before, after = ([f"w{i}" for i in rng.integers(0, 4, n)] for n in rng.integers(0, 60, 2))
            texts.append(" ".join([*before, *(line * length)[rng.integers(0, period) :][:length], *after]))
    return list(enumerate(texts))


def composed():
    """Made-up texts composed of the same passages: 2 and 3 share one that 1 lacks."""
    a, p, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "apb")
    return [(1, f"{a} {b}"), (2, f"{a} {p} {b}"), (3, f"{a} {p} {b}"), (4, f"{b} {a}")]


@pytest.mark.parametrize("batch", [10_000, 7])
@pytest.mark.parametrize("made", [rows, edited_copies, composed, lines_over_and_over])
def test_repeated_passages_match_brute_force(spark, made, batch):
    words = {r[0]: (r[1] or "").split() for r in made()}
    at = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            at.setdefault(tuple(w[k : k + 50]), set()).add((i, k))
    wanted = {(i, k + n) for places in at.values() if len({i for i, _ in places}) > 1 for i, k in places for n in range(50)}
    docs = spark.createDataFrame([r[:2] for r in made()], "doc_id long, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = repeats.repeated_passages(docs).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {(r.doc_id, n) for r in got for n in range(r.start_word, r.end_word)} == wanted
    classes = {(i, k): min(places)[0] for places in at.values() if len({i for i, _ in places}) > 1 for i, k in places}
    runs = [((r.doc_id, k), r.class_id) for r in got for k in range(r.start_word, r.end_word - 49)]
    assert len(runs) == len(classes) and dict(runs) == classes


def test_license_notice_and_phrase(spark):
    texts = [(1, "x " * 40 + "Released under the MIT License. " + "y " * 40), (2, "Licensed under CC BY-NC 4.0."), (3, None)]
    got = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {m.label for m in got[0].notices} == {"mit"} and got[0].places[0] == [43]
    assert {m.label for m in got[1].notices} == {"cc-by-nc"} and got[2].notices == []


def test_notices_are_found_wherever_they_start(spark):
    # Made-up texts: a long notice with ten words inserted, at every place; and a short one's words far apart.
    notice = next(n for _, n in licenses.NOTICES if len(n.split()) == 17).split()
    inserted = " ".join([*notice[:6], *["z"] * 4, *notice[6:11], *["q"] * 6, *notice[11:]])
    texts = [(i, "x " * i + inserted + " y" * 40) for i in range(70)] + [(70, "All the world has rights that x x x x are reserved.")]
    got = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [[(m.start, m.share) for m in r.notices] for r in got[:70]] == [[(i, 1.0)] for i in range(70)]
    assert got[70].notices == []


@pytest.mark.parametrize("label, notice", [
    ("all-rights-reserved", "Copyright 2020 Example. All rights reserved."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc0", "CC0 1.0 Universal"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
])
def test_usual_notices_are_known(spark, label, notice):
    texts = spark.createDataFrame([(1, "x " * 40 + notice + " y" * 40)], "doc_id long, text string")
    assert {m.label for m in licenses.scan_licenses(texts).first().notices} == {label}


def test_sketches_estimate_containment(spark):
    text = " ".join(f"v{i}" for i in range(9000))
    part = " ".join(f"v{i}" for i in range(3000))
    one = spark.createDataFrame([(text, part, "")], "a string, b string, c string")
    a, b, c = (fingerprints.sketch(F.col(x)) for x in "abc")
    got = one.select(fingerprints.likeness(a, b), fingerprints.likeness(c, c), fingerprints.likeness(a, c)).first()
    assert got[0] > 0.95 and got[1] == 1 and got[2] == 0


def test_short_texts_are_found_in_long_ones(spark):
    """Made-up texts of 12 to 150 words, each cut from one of 6,000 words."""
    rng = np.random.default_rng(5)
    pairs = []
    for n in [12, 20, 40, 80, 150] * 40:
        words, at = [f"w{i}" for i in rng.integers(0, 5000, 6000)], int(rng.integers(0, 5800))
        pairs.append((" ".join(words[at : at + n]), " ".join(words), " ".join(f"w{i}" for i in rng.integers(0, 5000, n))))
    texts = spark.createDataFrame(pairs, "part string, whole string, strange string")
    held = texts.select(*[fingerprints.sketch(F.col(c)).alias(c) for c in texts.columns])
    got = held.select(
        fingerprints.likeness(F.col("part"), F.col("whole")), fingerprints.likeness(F.col("whole"), F.col("part")),
        fingerprints.likeness(F.col("strange"), F.col("whole")),
    )
    assert {tuple(r) for r in got.collect()} == {(1.0, 1.0, 0.0)}


def test_quality_on_held_out_labels(spark, medium):
    scored = quality.score_documents(spark, medium).where("held_out")
    both = scored.join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").toPandas()
    assert (both["predicted"] == both["quality"]).mean() > 0.9


def test_archives_round_trip_and_damage(spark, scratch):
    page = "<p>made-up page</p>" * 20
    pages = spark.createDataFrame([(1, "u", page), (2, None, page), (3, "u", None)], "page_id long, url string, html string")
    archives = warc.archive_pages(pages, os.path.join(scratch, "archives"))
    got = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert got["urn:page:1"].payload == page.encode() and got["urn:page:3"].payload_bytes == 0
    assert got["urn:page:2"].refers_to == "urn:page:1" and got["urn:page:2"].payload_bytes == len(page)
    assert warc.parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")["problem"]
    assert list(warc.frames(io.BytesIO(b""))) == []

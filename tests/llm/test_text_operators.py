"""The text corpus operators against plain Python on small rows built here."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from uptake.llm import embeddings, licenses, packing, personal, secrets, sentencepieces, simhash, spotsigs, toxicity, urls
from uptake.llm.components import connected_components

ODD = [(1, None), (2, ""), (3, "one"), (4, "one"), (4, "one"), (5, "word " * 3000), (6, "é ñ 漢字 ."), (None, "no id")]


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def random_texts(n, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choices(["alpha", "beta", "gamma", "the", "of", "delta", "omega", "rho", "sigma", "tau"], k=rng.randint(1, 60))) for _ in range(n)]


def test_components_match_a_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(0, 80), rng.randint(0, 80)) for _ in range(50)] + [(k, k + 1) for k in range(100, 160)] + [(5, 5)]
    root = {k: k for k in range(200)}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: find(x) for a, b in edges for x in (a, b) if a != b}


def test_covering_masks_hide_every_close_difference():
    masks = simhash.covering_masks(3)
    rng = random.Random(2)
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(int(m) & difference == 0 for m in masks)


def test_near_duplicates_match_all_pairs(spark):
    texts = random_texts(60)
    texts += [t + " tau" for t in texts[:30]] + texts[:20]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs(spark, list(enumerate(texts))), shingle_words=2, max_bits=6).collect()}
    prints = [simhash.text_fingerprint(t, 2) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            group[i] = min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 6)
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_one_row_of_each_group_stays(spark):
    kept = simhash.keep_first_copies(docs(spark, [(7, "a b c"), (3, "a b c"), (3, "a b c"), (9, "something else entirely here")]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 9]


def test_texts_that_share_an_id_are_told_apart(spark):
    rows = [(1, "a b c"), (2, "a b c"), (2, "a text of its own"), (None, "a b c"), (None, "a b c")]
    kept = [(r["doc_id"], r["text"]) for r in simhash.keep_first_copies(docs(spark, rows)).collect()]
    assert sorted(kept, key=str) == [(1, "a b c"), (2, "a text of its own"), (None, "a b c"), (None, "a b c")]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base + 0.1 * rng.standard_normal(base.shape), base[:10]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None])]
    found = {r["vec_id"]: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.999).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [found[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in (900, 901, 902, 903))


def test_recall_of_near_vectors_over_many_rows(spark):
    rng = np.random.default_rng(8)
    centres = np.repeat(rng.standard_normal((3_000, 48)), 4, axis=0)
    vectors = np.concatenate([centres + 0.3 * rng.standard_normal(centres.shape), rng.standard_normal(48) + 0.05 * rng.standard_normal((1_500, 48))])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = embeddings.near_vectors(rows).toPandas().set_index("vec_id")["n_links"].sort_index().to_numpy()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = np.concatenate([(unit[k : k + 1_000] @ unit.T >= 0.9).sum(1) - 1 for k in range(0, len(unit), 1_000)])
    assert (found <= links).all()
    assert found[:12_000].sum() >= 0.98 * links[:12_000].sum() > 0
    assert (found[12_000:] == links[12_000:]).all()


def test_components_with_nodes_of_many_edges(spark):
    star = [(0, k) for k in range(1, 3_000)] + [(9_999, k) for k in range(5_000, 7_000)]
    chain = [(k, k + 1) for k in range(20_000, 20_040)]
    edges = spark.createDataFrame([*star, *chain, (2_999, 5_000), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == dict.fromkeys([*range(3_000), *range(5_000, 7_000), 9_999], 0) | dict.fromkeys(range(20_000, 20_041), 20_000)


def test_license_phrases_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any lucky person obtaining a copy of this software"
    rows = [(1, "x Apache License, apache\nlicense"), (2, notice), (3, "apache the license"), *ODD[:3]]
    found = {r["_doc"]["doc_id"]: r for r in licenses.scan_licenses(docs(spark, rows[:3])).collect()}
    assert (found[1]["n_phrases"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (2, 1, 3, ["apache"])
    assert (found[2]["n_phrases"], found[2]["labels"]) == (0, ["mit"])
    assert (found[3]["n_phrases"], found[3]["labels"], found[3]["score"]) == (0, [], 0.0)


def test_secret_spans_and_random_strings(spark):
    # Credentials made up for this test.
    text = 'é api_key = "abcdefgh12345678" and AKIAABCDEFGHIJKLMN or 0123456789abcdef0 x Zk3vQ9xLw7Rt2BnY8mHc5Jd1PfGs'
    plain = " ".join(random_texts(80))
    ratios = secrets.character_ratios(secrets.labelled_samples(docs(spark, [(i, t + " configuration_value_name") for i, t in enumerate(random_texts(80))])))
    found = {r["doc_id"]: r["secrets"] for r in secrets.scan_secrets(docs(spark, [(1, text), (2, plain), (3, None)]), ratios).collect()}
    assert [(s["kind"], text[s["start"] : s["end"]][-5:]) for s in found[1]] == [("assign", "45678"), ("access", "JKLMN"), ("hex", "cdef0"), ("random", "1PfGs")]
    assert found[2] == found[3] == []


def test_fingerprints_compare_texts_and_find_the_next(spark):
    texts = random_texts(600, 5)
    rows = [(i * 7, t) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in spotsigs.fingerprint_edits(docs(spark, rows)).collect()}
    for i, t in enumerate(texts):
        following = texts[i - 1]
        assert found[i * 7]["edited"] == t[: len(t) - len(t) // 3] + following[: len(t) // 3]
    pair = spotsigs.with_signatures(docs(spark, [(1, "the old house of stone")]), "text", "s").select(spotsigs.likeness(F.col("s"), F.col("s"))).first()
    assert pair[0] == 1.0


def test_likeness_is_plain_jaccard_for_sets_of_any_size(spark):
    sets = [[1], list(range(1, 41)), [2, 3], [50, 51, 52]]
    rows = spark.createDataFrame([(a, b) for a in sets for b in sets], "a array<int>, b array<int>")
    for row in rows.select("a", "b", spotsigs.likeness(F.col("a"), F.col("b")).alias("x"), spotsigs.likeness(F.col("a"), F.col("b"), 0.5).alias("near")).collect():
        a, b = set(row["a"]), set(row["b"])
        assert row["x"] == pytest.approx(len(a & b) / len(a | b))
        assert row["near"] == row["x"] if row["x"] >= 0.5 else row["near"] in (None, row["x"])


def test_aliases_share_a_block_unless_allowed(spark):
    link = '<link rel="canonical" href="http://bad.org/x">'
    rows = [(1, "http://mirror.io/a", link), (2, "http://bad.org/x", ""), (3, "http://mirror.io/b", ""), (4, None, None), (5, "nothing", "")]
    rules = {"bad.org/": "block", "good.org/": "allow"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    verdicts = {r["page"]["page_id"]: r["verdict"] for r in urls.judge_urls(pages, rules).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}
    redirects = spark.createDataFrame([("http://good.org/", "http://mirror.io/a")], "source string, target string")
    assert {r["page"]["page_id"]: r["verdict"] for r in urls.judge_urls(pages, rules, redirects).collect()}[1] == "allow"


def test_texts_that_are_no_addresses_share_nothing(spark):
    rows = [(1, "no scheme", '<link rel="canonical" href="http://bad.org/x">', "x"), (2, "something else", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, _host string")
    assert {r["page"]["page_id"]: r["verdict"] for r in urls.judge_urls(pages, {"bad.org/": "block"}).collect()} == {1: "block", 2: "allow"}
    assert urls.judge_urls(pages.limit(0), {}).count() == 0


def test_packing_is_gapless_and_tight(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rows = [(i, t) for i, t in enumerate(random_texts(400, 6))] + [(1000, None), (1001, "alpha " * 9000)]
    pieces = packing.pack_documents(docs(spark, rows), sequence=256).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= 256 and len(sizes) <= 1.1 * sizes.sum() / 256 + 1
    from tokenizers import Tokenizer

    ids = np.array([*Tokenizer.from_file(path).encode(rows[0][1], add_special_tokens=False).ids, 2], "<u4")
    first = pieces[pieces["doc_id"] == 0].sort_values("start").iloc[0]
    assert first["ids_crc32"] == zlib.crc32(ids[: first["length"]].tobytes()) and first["doc_tokens"] == len(ids)


def test_piece_ids_equal_the_original_library():
    codec = sentencepieces.codec(os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.VOCABULARY))
    rng = random.Random(7)
    texts = ["".join(rng.choices([*"abcABC '\n\t.,-12é漢▁", "the", "  "], k=rng.randint(0, 20))) for _ in range(2000)]
    for text, (ids, same) in zip(texts, codec.encode(texts)):
        assert same and ids.tolist() == codec.reference.encode(text)
        assert codec.decode(ids) == text.replace(sentencepieces.MARK, " ")


def test_personal_data_patterns_and_tagger():
    # Personal data made up for this test.
    texts = [f"{w} jane.{i}@mail.example.com, {w} 10.0.{i}.7 or +1 (017) 555-77{i:02d} {w}" for i, w in enumerate(random_texts(60, 8))]
    known = [personal.pattern_spans(t) for t in texts]
    assert all([k for k, _, _ in spans] == ["email", "ip", "phone"] for spans in known)
    tagger = personal.fit_tagger(texts, known)
    ((base, added),) = personal.all_spans(["call me at (017) 555-7713 tomorrow"], tagger)
    assert base == [] and [k for k, _, _ in added] == ["phone"]
    assert personal.luhn("4111111111111111") and not personal.luhn("4111111111111112")


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    texts = [t + (" nastyword" * rng.randint(1, 3) if i % 4 == 0 else "") for i, t in enumerate(random_texts(600, 10))]
    table = docs(spark, list(enumerate(texts)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labels)
    right = [(model.score(texts[i]) >= 0.5) == (i % 4 == 0) for i in range(400, 600)]
    assert np.mean(right) > 0.95 and 0 <= model.score(None) <= 1


def test_labels_that_teach_nothing_drop_nothing(spark):
    table = docs(spark, list(enumerate(random_texts(20))))
    for labels in ([], [(1, 1)], [(1, 1), (2, 0), (3, 0)], [(900 + i, i % 2) for i in range(40)], [(i, 1) for i in range(20)]):
        model = toxicity.fit_toxicity(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert not model.informed and toxicity.drop_toxic(table, model, threshold=0.3).count() == 20
        assert model.score("any text") == pytest.approx(sum(t for _, t in labels) / max(1, len(labels)), abs=1e-9)


def test_clashing_column_names(spark):
    table = docs(spark, [(1, "mail jo@example.com"), (2, "@" * 300_000)])
    for name in ("_known", "_found", "secrets", "_doc"):
        table = table.withColumn(name, F.lit("mine"))
    found = {r["doc_id"]: r for r in personal.find_personal(table, None).collect()}
    assert [s["kind"] for s in found[1]["_known"]] == ["email"] and found[1]["_found"] == "mine" and found[2]["_known"] == []
    assert secrets.scan_secrets(table, [0.0] * len(secrets.ALPHABET) ** 2).columns.count("secrets") == 1


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, rows):
    table = docs(spark, rows).withColumn("votes", F.lit(1)).withColumn("_row", F.lit(2)) if rows else docs(spark, rows)
    assert licenses.scan_licenses(table).count() == len(rows)
    assert secrets.scan_secrets(table, [0.0] * len(secrets.ALPHABET) ** 2).count() == len(rows)
    assert spotsigs.fingerprint_edits(table).count() == len(rows)
    assert simhash.near_duplicates(table).count() == len(rows)
    assert personal.find_personal(table, None).count() == len(rows)
    assert sentencepieces.encode_texts(table).count() == len(rows)
    assert packing.pack_documents(table).select(F.sum("length")).first()[0] == packing.pack_documents(table, sequence=512).select(F.sum("length")).first()[0]
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert table.select(toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(table, none))).count() == len(rows)

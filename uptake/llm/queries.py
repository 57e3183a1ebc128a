"""The corpus jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import embeddings, filters, licenses, packing, passages, personal, secrets, sentencepieces, simhash, spotsigs, toxicity, urls


#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3
#: Words of a shingle and bits that may differ between near-duplicate fingerprints.
SHINGLE_WORDS, MAX_BITS = 4, 4
#: Address rules of the page filter.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", *columns, "text")


def _span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document; fingerprints of 4-word shingles link at 4 bits or fewer."""
    found = simhash.near_duplicates(_documents(spark, root), shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def personal_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document by kind, with a checksum of what the patterns find."""
    docs = _documents(spark, root)
    found = personal.find_personal(docs, personal.train_on(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("_known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = F.array(*map(F.lit, personal.KINDS))
    both = F.array_sort(F.transform(F.concat("_known", "_added"), lambda x: F.struct(F.array_position(kinds, x["kind"]).alias("rank"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(_span_list(F.col("_known")), 256).alias("base_sha256"), _span_list(both).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every tokenised document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, root))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.9 or more, and whether it stands for its group."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return embeddings.near_vectors(vectors, threshold=0.9).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them and against the original library."""
    return sentencepieces.encode_texts(_documents(spark, root))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the address rules, or their aliases' rules, allow or block."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return urls.judge_urls(pages, PAGE_RULES).select("page.page_id", "host", "path", "rule", "verdict")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document: how many, where, and which licenses they name."""
    return licenses.scan_licenses(_documents(spark, root)).select(
        "_doc.doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def fingerprint_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document's are."""
    found = spotsigs.fingerprint_edits(_documents(spark, root))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), spotsigs.fingerprint(F.col("signatures")).alias("fingerprint"),
        spotsigs.fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        spotsigs.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        F.coalesce(spotsigs.likeness(F.col("signatures"), F.col("next_signatures")), F.lit(0.0)).alias("near_next"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random strings in every document, with a checksum of the credentials' places."""
    docs = _documents(spark, root)
    ratios = secrets.character_ratios(secrets.labelled_samples(docs))
    found = secrets.scan_secrets(docs, ratios)
    known = found.withColumn("known", F.filter("secrets", lambda x: x["kind"] != "random"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return known.select(
        "doc_id", *map(count, secrets.PATTERNS), F.sha2(_span_list(F.col("known")), 256).alias("base_sha256"), _span_list(F.col("secrets")).alias("spans")
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their ids, whose labels no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model of a folder's labels, for documents that aren't held out."""
    return toxicity.fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    docs = _documents(spark, root)
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, root, docs))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source in every order, and how many good and toxic documents go."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    marks = spark.read.parquet(f"{root}/labels.parquet").groupBy(F.col("doc_id").alias("doc")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = filters.failed_filters(docs, F.col("source")).join(marks, "doc", "left")
    return filters.audit_filters(failed, "ABCDE", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document repeat passages of 50 bytes or more of smaller ids, and a checksum of the rest."""
    found = passages.cut_repeated_passages(_documents(spark, root), least=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

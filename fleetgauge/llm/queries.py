"""Reports that run the operators with production settings on the tables in a data directory.

The directory holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet. Where a
report, or its exactly computed part, can be expressed in SQL, a constant provides a DuckDB
reference query for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.decontamination import find_contamination
from fleetgauge.llm.lm_scoring import score_texts
from fleetgauge.llm.main_text import extract_main_text
from fleetgauge.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from fleetgauge.llm.packing import pack_documents
from fleetgauge.llm.pii import find_pii
from fleetgauge.llm.quality import clean_lines, with_text_statistics
from fleetgauge.llm.sharding import HashRing, assign_shards
from fleetgauge.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COMMON_PII_KINDS = ("email", "ip", "card", "phone")
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on 80% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(_fold(5) != 0)
    return fit_toxicity(_read_texts(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    return score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (SELECT DISTINCT doc_id, place + unnest([0, 1, 2]) FROM repeated),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       (SELECT count(*) - count(DISTINCT line) FROM lines
        WHERE lines.doc_id = texts.doc_id AND regexp_matches(line, '[^\x20\x09-\x0D]'))
           AS n_dup_lines,
       (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
FROM texts
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the length, repetition and line-cleaning filters."""
    cleaned = clean_lines(with_text_statistics(_read_texts(spark, data_dir)))
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "lost_share",
        F.length("clean_text").cast("long").alias("clean_chars"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COMMON_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COMMON_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(3, 0.85)
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shard row counts differ by at most one.

    ``grown_shard`` is null because, with bounded loads, an assignment also depends on the other
    documents.
    """
    text = F.coalesce("text", F.lit(""))
    doc_metadata = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(doc_metadata, HashRing(SHARDS)).select(
        *doc_metadata.columns,
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
split AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS number
    FROM texts),
words AS (
    SELECT number, doc_id, item, len(words) AS size, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM words),
windows AS (SELECT * FROM ahead WHERE doc_id IS NULL AND place <= greatest(size - 9, 1)),
hits AS (
    SELECT d.doc_id, w.item, d.place + unnest(range(len(w.ten))) AS place
    FROM ahead d JOIN windows w ON d.ten = w.ten AND len(w.ten) = 10
    UNION ALL
    SELECT d.doc_id, w.item, d.place + unnest(range(len(w.ten)))
    FROM ahead d JOIN windows w
        ON len(w.ten) < 10 AND d.word = w.word AND d.ten[1:len(w.ten)] = w.ten)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item, ',' ORDER BY hits.item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in the packed 1,024-token sequences."""
    return pack_documents(_read_texts(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


# DuckDB has no CRC-32, so this query requires a precomputed ``folds`` table of (doc_id, held_out).
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and trigram log10 probability, training on 6 of 7 folds."""
    return score_texts(_read_texts(spark, data_dir), is_training=_fold(7) != 2).select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )

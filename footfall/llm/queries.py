"""Predefined corpus queries over a directory of Parquet tables. Each query is a function of (spark, sf_dir).

The tables are `documents` (doc_id, text, ...), `labels` (doc_id, quality), `embeddings` (vec_id, embedding) and
`pages` (page_id, url, html). Vocabulary files are loaded from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.lists import evaluate_once
from footfall.functions.text import split_tokens
from footfall.llm import (
    licenses,
    line_dedup,
    near_dedup,
    packing,
    pieces,
    quality,
    search,
    url_filter,
)
from footfall.llm.collocations import mine_collocations, top_collocations
from footfall.llm.crf import LinearChainCRF
from footfall.llm.documents import tokenizer_path
from footfall.llm.fingerprints import to_hex
from footfall.llm.substring_dedup import dedup_substrings
from footfall.llm.tokenizing import TextEncoder
from footfall.plans.spreading import ensure_min_parallelism

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Example URL policy, as (action, host, path) tuples.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, partitioned to use all cores even if it is a single file."""
    return ensure_min_parallelism(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from quality model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(docs: DataFrame, data_dir: str) -> LinearChainCRF:
    """Train the quality model on `docs` using the labels in `data_dir`, excluding the holdout set."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return quality.train_quality_model(docs, labels.filter(~is_held_out()))


def quantized_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, quantized in steps of 1/64."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding"), 64).alias("vector")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


QUANTIZED_NEIGHBORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([q.vector[i] * c.vector[i] FOR i IN range(1, len(q.vector) + 1)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled `piece_ids`, their count, and whether they decode to the original text."""
    vocabulary = pieces.load_vocabulary(tokenizer_path(PIECE_VOCABULARY))
    encoded = pieces.encode_documents(
        read_table(spark, sf_dir, "documents"), vocabulary
    )
    return encoded.select(
        "doc_id", "text", evaluate_once(F.col("piece_ids")).alias("piece_ids")
    ).select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").alias("n_pieces"),
        pieces.decode("piece_ids", vocabulary)
        .eqNullSafe(F.col("text"))
        .alias("round_trips"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its cluster, linked by Hamming distance <= 3."""
    groups = near_dedup.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    deduped = line_dedup.dedup_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped.select("doc_id", "text", "n_lines", "n_removed_lines")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 1,024-token sequences and return each chunk's position and token checksum."""
    encoder = TextEncoder(tokenizer_path(BYTE_VOCABULARY))
    return packing.pack_documents(
        read_table(spark, sf_dir, "documents"), encoder
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality `score`, `predicted` label, and whether its label was `held_out` of training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = quality.score_documents(docs, fit_quality_model(docs, sf_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the license families detected in each document and the paragraphs that mention them."""
    docs = read_table(spark, sf_dir, "documents")
    scanned = licenses.scan_licenses(docs, licenses.train_license_model(docs))
    return scanned.select("doc_id", "licenses", "license_findings")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page, propagating blocks through canonical links and redirects."""
    verdicts = url_filter.apply_url_rules(
        read_table(spark, sf_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )
    return verdicts.drop("url")


def ranked_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of 2-4 words per language, with phrase (a), left (l) and right (r) counts."""
    top = top_collocations(
        mine_collocations(read_table(spark, sf_dir, "documents")), 2000
    )
    return top.selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n",
        "score",
    )


RANKED_COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^ \t]+') AS words
    FROM lowered
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), occurrences AS (
    SELECT lang,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM pieces, range(1, 5) AS sizes(size)
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), stretches AS (
    SELECT lang, f, array_to_string(words[i:j], ' ') AS inside
    FROM counts, range(1, 5) AS firsts(i), range(1, 5) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM counts c
    WHERE NOT EXISTS (FROM stretches s WHERE s.lang = c.lang AND s.inside = c.phrase AND 100 * s.f >= 80 * c.f)
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r, (2000000::HUGEINT * c.f // (x.f + y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(c.words[:c.k], ' ')
    JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(c.words[c.k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, c.k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a SHA-256 of the remaining words."""
    deduped = dedup_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), window=20
    )
    digest = F.sha2(F.concat_ws(" ", split_tokens(F.col("text"))), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


DEDUPLICATED_SUBSTRINGS_SQL = r"""
WITH texts AS (
    SELECT DISTINCT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS sequence, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
), cleaned AS (
    SELECT doc_id, count(*) AS n_words, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

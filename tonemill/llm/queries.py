"""Predefined corpus jobs over a directory of tables; each takes ``(spark, data_dir)``.

The tables are ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``. Long outputs are
reported as SHA-256 digests, so that two runs can be compared row by row. Where a result can be expressed
in SQL, a constant next to the job holds a DuckDB reference query that the tests compare it against.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
)

from tonemill.llm import quality, toxicity
from tonemill.llm.bpe import BpeCodec, decode_lists
from tonemill.llm.collocations import mine_collocations, top_collocations
from tonemill.llm.decontamination import measure_contamination
from tonemill.llm.katz import KatzModel
from tonemill.llm.learning import sample_listed_docs, select_listed_ids
from tonemill.llm.lexicon import Lexicon
from tonemill.llm.near_duplicates import find_near_duplicates
from tonemill.llm.neighbours import nearest_neighbours
from tonemill.llm.phrase_index import PhraseIndex
from tonemill.llm.repeated_lines import drop_repeated_lines
from tonemill.llm.simhash import find_simhash_groups
from tonemill.llm.tables import select_texts
from tonemill.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from tonemill.sources.tables import table_path

SCORE_THRESHOLD = 0.3
WORD_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"

SITE_RULES = (
    UrlRule.site(ALLOW, "com", "/"),
    UrlRule.site(BLOCK, "example.com", "/en/"),
    UrlRule.site(ALLOW, "www.example.com", "/en/"),
    UrlRule.site(BLOCK, "net", "/es/"),
    UrlRule.site(BLOCK, "net", "/fr/"),
)

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_INDEX_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _with_prediction(scored: DataFrame) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select(*scored.columns[:3], predicted, *scored.columns[3:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items they match."""
    index = PhraseIndex.build(read(spark, data_dir, "documents"))
    return measure_contamination(index, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_INDEX_TOKENS_SQL} AS words FROM documents),
items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_INDEX_TOKENS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 13) AS width, array_to_string(words[i : i + 12], ' ') AS passage
    FROM items, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS t(i) WHERE len(words) > 0),
passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS i,
        unnest([array_to_string(words[j : j + width - 1], ' ') FOR j IN range(1, len(words) - width + 2)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(i, i + width)) AS word FROM passages JOIN windows USING (width, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train with documents labelled good as the trusted set, minus a 20% holdout, and all documents as unlabelled."""
    trusted = labels.filter((col("quality") == 1) & ~_in_fold(0, 5))
    return quality.QualityModel.fit(
        sample_listed_docs(docs, trusted, quality.SAMPLE_ROWS), docs
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, and whether its label was held out from training."""
    docs = read(spark, data_dir, "documents")
    score = train_quality_model(docs, read(spark, data_dir, "labels")).score(
        col("text")
    )
    return _with_prediction(
        select_texts(docs).select(
            "doc_id", _in_fold(0, 5).alias("held_out"), score.alias("score")
        )
    )


def deduplicate_shared_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate lines of 40+ characters found in 5+ documents, keeping them only in the highest ``doc_id``."""
    return drop_repeated_lines(docs, min_length=40, min_documents=5, keep="last")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document, and a digest of the remaining text."""
    cleaned = deduplicate_shared_lines(read(spark, data_dir, "documents"))
    text_digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", text_digest.alias("kept_sha256")
    )


REPEATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model trained with one of seven folds held out."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    lexicon = Lexicon.count(docs.filter(~held_out))
    encoded_train = lexicon.encode(docs.filter(~held_out))
    model = KatzModel.fit_encoded(lexicon, encoded_train)
    return model.score_encoded(
        encoded_train.union(lexicon.encode(docs.filter(held_out)))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read(spark, data_dir, "documents")).drop("row_key")


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents) WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic span count, with 25% held out from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    labels_by_class = [labels.filter(col("toxic") == label) for label in (1, 0)]
    toxic, clean = (
        sample_listed_docs(docs, class_labels, toxicity.SAMPLE_ROWS)
        for class_labels in labels_by_class
    )
    counts = [
        select_listed_ids(docs, class_labels).count()
        for class_labels in labels_by_class
    ]
    prediction = toxicity.ToxicityTagger.fit_documents(
        toxic, clean, class_counts=counts
    ).judge(col("text"))
    scored = select_texts(docs).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    n_spans = array_size("verdict.spans").alias("n_spans")
    return _with_prediction(
        scored.select("doc_id", "held_out", "verdict.score", n_spans)
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents, returning ``doc_id, n_tokens``, digests of the token ids and decoded text, and ``input_ids``.

    Every row, including duplicates, is encoded independently and without truncation. Null is treated as
    empty text, an empty table returns no rows, and other columns are ignored.
    """
    codec = BpeCodec(docs.sparkSession, tokenizer_path(WORD_TOKENIZER))

    @arrow_udf(
        "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string, input_ids: array<int>>"
    )
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            columns = {
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                    for ids in id_lists
                ],
                "decoded_sha256": [
                    hashlib.sha256(text.encode()).hexdigest()
                    for text in decode_lists(codec.assembler(), id_lists)
                ],
                "input_ids": id_lists,
            }
            yield pa.record_batch(columns).to_struct_array()

    tokens = compute_digests(codec.encode(col("text"))).alias("tokens")
    return select_texts(docs).select("doc_id", tokens).select("doc_id", "tokens.*")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return encode_documents(read(spark, data_dir, "documents")).drop("input_ids")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding the vector itself."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching site rule and allow/block verdict."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).drop("url")


URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS text,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
located AS (SELECT page_id, {_LOWERCASE_TEXT_SQL} AS host, path FROM parts),
rules(verdict, site, prefix) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/'))
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule,
    coalesce(
        arg_max(rules.verdict, length(site || prefix)),
        (SELECT arg_max(plain.verdict, length(plain.site || plain.prefix)) FROM rules AS plain
         WHERE ends_with('.' || regexp_replace(host, '^.*@|[.]*(:[0-9]*)?$', '', 'g'), '.' || plain.site)
             AND starts_with(coalesce(try(url_decode(path)), path), plain.prefix)),
        'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two sides of its lowest-scoring split,
    and ``n`` is the language's token count.
    """
    collocations = top_collocations(
        mine_collocations(read(spark, data_dir, "documents")), 2_000
    )
    count_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "n_tokens": "n",
    }
    rank = col("rank").cast("long")
    return collocations.withColumnsRenamed(count_aliases).select(
        "lang", rank, "phrase", *count_aliases.values(), "score"
    )


COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([array_to_string(words[i : i + more], ' ') FOR i IN range(1, len(words) - more + 1)])
              AS phrase
          FROM pieces, range(5) AS t(more))
    GROUP BY lang, phrase HAVING f >= 100),
cuts AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.words = whole.words[: k]
    JOIN frequent AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1 :]
    JOIN totals ON totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM cuts
WHERE NOT EXISTS (
    FROM frequent AS longer WHERE longer.lang = cuts.lang AND longer.f >= a AND longer.phrase <> cuts.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' '))
QUALIFY rank <= 2000
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_simhash_groups(read(spark, data_dir, "documents")).select(
        "doc_id", hex_fingerprint, "component_id"
    )

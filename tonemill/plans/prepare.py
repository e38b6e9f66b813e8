"""Preparation stage: convert a raw corpus into saved splits of padded token id sequences."""

from __future__ import annotations

import hashlib
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    col,
    count,
    count_if,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import StructType

from tonemill.config import CorpusColumns, Preparation, Training
from tonemill.functions.scores import class_name, encode_label
from tonemill.models.word_vectors import WordVectors
from tonemill.operators.split import SPLITS, stratified_split
from tonemill.operators.vocabulary import Vocabulary
from tonemill.operators.word_counts import count_words, vocabulary_sizes
from tonemill.session import cached, run_concurrently, spread
from tonemill.sources import files
from tonemill.sources.tables import require_columns
from tonemill.sources.versions import Versions, publish_tables, read_published

_MANIFEST_FILE = "dataset.json"


@dataclass(frozen=True, eq=False)
class Dataset:
    """One saved version of a prepared corpus.

    ``rows`` contains the id, ``label``, ``split``, ``n_tokens`` and ``sequence``, plus the word vector ids as
    ``vector_sequence`` if ``vectors`` is set. It is partitioned by split, so each split can be read
    independently. ``dataset_id`` is a hash of the source rows and preparation options.
    """

    folder: str
    dataset_id: str
    id_column: str
    preparation: Preparation
    sizes: dict[str, int]
    rows: DataFrame
    vocabulary: Vocabulary
    vectors: WordVectors | None
    class_names: tuple[str, str]

    def split(self, *names: str) -> DataFrame:
        return self.rows.filter(col("split").isin(*names))

    def report(self, name: str) -> DataFrame:
        """Read a saved report: ``split_summary`` or ``vocabulary_sizes``."""
        return self.rows.sparkSession.read.parquet(f"{self.folder}/{name}")

    def tokenized(self) -> DataFrame:
        """Return the id, ``label`` and ``split`` of every row, with its untruncated cleaned text as ``tokens``."""
        schema = StructType(
            [self.rows.schema[name] for name in (self.id_column, "label", "split")]
        )
        return self.rows.sparkSession.read.schema(
            schema.add("tokens", "string")
        ).parquet(f"{self.folder}/tokens")

    def with_vectors(self, training: Training) -> Dataset:
        """Return this dataset with word vectors, fitting them on the train split if none were supplied."""
        if self.vectors:
            return self
        train = self.tokenized().filter(col("split") == "train")
        vectors = WordVectors.from_tokens(
            train, self.vocabulary, training.embedding_dim, training.seed
        )
        return replace(
            self,
            rows=self.rows.withColumn("vector_sequence", col("sequence")),
            vectors=vectors,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Dataset:
        folder = Versions(spark, path).require_latest("prepared dataset")
        vectors = (
            WordVectors.load(spark, f"{folder}/vectors")
            if files.exists(spark, f"{folder}/vectors")
            else None
        )
        return cls._open(
            spark, folder, Vocabulary.load(spark, f"{folder}/vocabulary"), vectors
        )

    @classmethod
    def _open(
        cls,
        spark: SparkSession,
        folder: str,
        vocabulary: Vocabulary,
        vectors: WordVectors | None,
    ) -> Dataset:
        manifest = files.read_json(spark, f"{folder}/{_MANIFEST_FILE}")
        schema = StructType.fromJson(manifest["schema"])
        rows = spark.read.schema(schema).parquet(f"{folder}/rows").select(*schema.names)
        preparation = Preparation.from_dict(manifest["preparation"])
        metadata = (
            folder,
            manifest["dataset_id"],
            schema.names[0],
            preparation,
            manifest["sizes"],
        )
        return cls(*metadata, rows, vocabulary, vectors, tuple(manifest["class_names"]))


def split_summary(rows: DataFrame, max_len: int) -> DataFrame:
    """Return the row count, positive count, mean unpadded length and truncated row count for each split."""
    return rows.groupBy("split").agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("positives"),
        avg("n_tokens").alias("avg_sequence_length"),
        count_if(col("n_tokens") > max_len).alias("truncated_sequences"),
    )


def labelled(corpus: DataFrame, columns: CorpusColumns) -> DataFrame:
    """Select the id, ``label`` (encoded as 0 or 1) and ``text`` from the corpus."""
    require_columns(corpus, [columns.id, columns.text, columns.label], "corpus")
    label = encode_label(col(columns.label), columns.positive)
    return corpus.select(
        columns.id, label.alias("label"), col(columns.text).alias("text")
    )


def report_class_sizes(
    corpus: DataFrame, path: str, columns: CorpusColumns = CorpusColumns()
) -> DataFrame:
    """Replace and return the ``class_sizes`` table at ``path``, which has ``label, n_rows, name`` for both classes."""
    counts = labelled(corpus, columns).agg(
        array(*(count_if(col("label") == c) for c in (0, 1))).alias("counts")
    )
    sizes = counts.select(posexplode("counts").alias("label", "n_rows"))
    class_sizes = sizes.withColumn(
        "name", class_name(col("label"), columns.class_names)
    )
    publish_tables(corpus.sparkSession, path, {"class_sizes": class_sizes})
    return read_published(corpus.sparkSession, path, "class_sizes")


def label_and_split(
    corpus: DataFrame,
    preparation: Preparation = Preparation(),
    columns: CorpusColumns = CorpusColumns(),
) -> DataFrame:
    """Encode labels and assign stratified splits, returning the id, ``label``, ``text`` and ``split``."""
    return stratified_split(labelled(corpus, columns), columns.id, preparation)


def prepare_dataset(
    corpus: DataFrame,
    path: str,
    preparation: Preparation = Preparation(),
    columns: CorpusColumns = CorpusColumns(),
    vectors: WordVectors | None = None,
) -> Dataset:
    """Clean, split and encode a corpus with a vocabulary fitted on train only, replacing the dataset at ``path``.

    Each text is cleaned once and written to the dataset's ``tokens`` table. Only word counts are shuffled, not texts.
    """
    spark = corpus.sparkSession
    unfitted_vocab = Vocabulary.of(preparation)
    texts = spread(label_and_split(corpus, preparation, columns)).withColumn(
        "source", _row_hash(columns)
    )
    cleaned = unfitted_vocab.tokenize(texts, "text")
    with Versions(spark, path).publish() as folder:
        cleaned.write.partitionBy("split").parquet(f"{folder}/tokens")
        tokenized = (
            spark.read.schema(cleaned.schema)
            .parquet(f"{folder}/tokens")
            .select(*cleaned.columns)
        )
        with cached(
            count_words(tokenized.filter(col("split") == "train"), columns.id)
        ) as train_counts:
            vocabulary = unfitted_vocab.fit_counts(train_counts)
            # One combined scan would pack the large train files into a few partitions, limiting every fit's parallelism.
            all_splits = reduce(
                DataFrame.union,
                (tokenized.filter(col("split") == name) for name in SPLITS),
            )
            rows = vocabulary.encode_tokens(
                vectors.encode(all_splits) if vectors else all_splits, col("tokens")
            )
            rows = rows.drop("tokens", "source")

            def write_rows() -> dict[str, int]:
                rows.write.partitionBy("split").parquet(f"{folder}/rows")
                saved_rows = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
                summary = split_summary(saved_rows, preparation.max_len).toArrow()
                files.write_small_table(spark, f"{folder}/split_summary", summary)
                return dict.fromkeys(SPLITS, 0) | {
                    row["split"]: row["n_rows"] for row in summary.to_pylist()
                }

            def write_artifacts_and_compute_id() -> str:
                vocabulary.save(f"{folder}/vocabulary")
                report = vocabulary_sizes(train_counts, preparation.max_words).toArrow()
                files.write_small_table(spark, f"{folder}/vocabulary_sizes", report)
                if vectors:
                    vectors.save(f"{folder}/vectors")
                return _dataset_id(
                    _checksum(tokenized, col("source")), preparation, columns, vectors
                )

            sizes, dataset_id = run_concurrently(
                spark, [write_rows, write_artifacts_and_compute_id]
            )
        manifest = {
            "dataset_id": dataset_id,
            "preparation": asdict(preparation),
            "class_names": columns.class_names,
            "sizes": sizes,
            "schema": rows.schema.jsonValue(),
        }
        files.write_json(spark, f"{folder}/{_MANIFEST_FILE}", manifest)
    return Dataset._open(spark, folder, vocabulary, vectors)


def _row_hash(columns: CorpusColumns) -> Column:
    return xxhash64(columns.id, "label", "text")


def _checksum(df: DataFrame, row_hash: Column) -> tuple:
    return tuple(df.agg(count("*"), bit_xor(row_hash)).first())


def _dataset_id(
    checksum: tuple,
    preparation: Preparation,
    columns: CorpusColumns,
    vectors: WordVectors | None,
) -> str:
    inputs = [checksum, preparation, columns]
    if vectors:
        inputs.append(vectors.vocabulary.checksum)
        inputs.append(_checksum(vectors.tokens.table, xxhash64("token_id", "vector")))
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def prepare_or_reuse(
    corpus: DataFrame,
    path: str,
    preparation: Preparation = Preparation(),
    columns: CorpusColumns = CorpusColumns(),
    vectors: WordVectors | None = None,
) -> Dataset:
    """Reuse the dataset at ``path`` if it was built from the same rows and options; otherwise rebuild it."""
    spark = corpus.sparkSession
    if latest := Versions(spark, path).latest():
        expected_id = _dataset_id(
            _checksum(labelled(corpus, columns), _row_hash(columns)),
            preparation,
            columns,
            vectors,
        )
        if (
            files.read_json(spark, f"{latest}/{_MANIFEST_FILE}")["dataset_id"]
            == expected_id
        ):
            return Dataset.load(spark, path)
    return prepare_dataset(corpus, path, preparation, columns, vectors)

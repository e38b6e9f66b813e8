from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests import awkward, brute_force
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    make_df,
    read_rows,
    collect_sorted_rows,
)
from tonemill.config import Cleaning, Preparation
from tonemill.operators import ordering
from tonemill.operators.vocabulary import Vocabulary, regroup_words
from tonemill.operators.word_counts import (
    count_words,
    top_words,
    vocabulary_sizes,
    word_index,
)
from tonemill.plans.prepare import (
    Dataset,
    prepare_dataset,
    prepare_or_reuse,
    report_class_sizes,
)
from tonemill.queries import preparation


@pytest.fixture(scope="module")
def corpus(spark):
    return make_df(spark, "id long, tokens string", [(2, "c a d"), (1, "b a b")])


def test_words_rank_by_count_then_first_occurrence(corpus, monkeypatch):
    counts = count_words(corpus, "id")
    expected_index = [(1, "<OOV>"), (2, "b"), (3, "a"), (4, "c"), (5, "d")]
    assert collect_sorted_rows(word_index(counts), "token_id", "word") == expected_index
    assert (
        collect_sorted_rows(top_words(counts, 5), "token_id", "word")
        == expected_index[:4]
    )
    assert collect_sorted_rows(vocabulary_sizes(counts, 5)) == [(5, 5, 5, 6)]
    monkeypatch.setattr(ordering, "MAX_HEAP_ROWS", 1)
    assert (
        collect_sorted_rows(top_words(counts, 5), "token_id", "word")
        == expected_index[:4]
    )


@pytest.mark.parametrize("max_broadcast_words", [100, 1], ids=["broadcast", "join"])
def test_encoding(spark, corpus, max_broadcast_words):
    vocabulary = Vocabulary(
        max_words=5, max_len=4, max_broadcast_words=max_broadcast_words
    ).fit(corpus, "id", "tokens")
    texts = make_df(
        spark,
        "id long, text string",
        [(1, "A d z c b"), (2, None), (3, "42"), (4, "b!"), (4, "b!")],
    )
    assert collect_sorted_rows(
        vocabulary.encode(texts, "text"), "id", "n_tokens", "sequence"
    ) == [
        (1, 5, [3, 1, 1, 4]),
        (2, 0, [0, 0, 0, 0]),
        (3, 0, [0, 0, 0, 0]),
        (4, 1, [2, 0, 0, 0]),
        (4, 1, [2, 0, 0, 0]),
    ]


def test_regroup_words_rebuilds_multiple_sequences_in_one_batch():
    duplicate_key_rows = [
        (7, 1, None, None),
        (7, 0, 3, "a"),
        (7, 0, 3, "b"),
        (7, 1, None, None),
    ]
    other_rows = [
        (-2, 2, 9, None),
        (5, None, None, "wordless"),
        (-2, 0, 9, "c"),
        (-2, 1, 4, None),
        (9, None, None, "null"),
    ]
    regrouped = regroup_words(
        make_arrow_table(
            "key long, pos int, token_id int, row string",
            duplicate_key_rows + other_rows,
        )
    )
    token_ids_by_row = dict(zip(*regrouped.to_pydict().values()))
    assert token_ids_by_row == {
        "a": [3, 1],
        "b": [3, 1],
        "c": [9, 4, 9],
        "wordless": [],
        "null": [],
    }


def test_unfitted_or_missing_vocabulary_raises(spark, corpus, tmp_path):
    with pytest.raises(ValueError, match="not been fitted"):
        Vocabulary().save(str(tmp_path))
    with pytest.raises(ValueError, match="not been fitted"):
        Vocabulary().encode(corpus, "tokens")
    with pytest.raises(FileNotFoundError, match="vocabulary"):
        Vocabulary.load(spark, str(tmp_path))


def test_vocabulary_round_trip_preserves_config_and_entries(spark, corpus, tmp_path):
    cleaning = Cleaning(remove_stop=True, stem=True, stop_words=("b",))
    fitted = Vocabulary(4, 3, cleaning).fit(corpus, "id", "tokens")
    fitted.save(str(tmp_path))
    loaded = Vocabulary.load(spark, str(tmp_path))
    assert (loaded.max_words, loaded.max_len, loaded.cleaning) == (4, 3, cleaning)
    assert_tables_equal(
        loaded.encode(corpus, "tokens"), fitted.encode(corpus, "tokens")
    )


def assert_prepared(rows, texts, labels, max_words, max_len):
    rows = collect_sorted_rows(rows)
    word_to_id = brute_force.build_word_index(
        [texts[row[0]] for row in rows if row[2] == "train"], max_words
    )
    assert [
        (i, label, n_tokens, sequence) for i, label, _, n_tokens, sequence in rows
    ] == [
        (
            i,
            labels[i],
            len(brute_force.clean_words(texts[i])),
            brute_force.sequence(texts[i], word_to_id, max_len),
        )
        for i in sorted(labels)
    ]


def test_prepare_dataset_fits_vocabulary_on_train_split_only(spark, small_dir):
    reviews = read_rows(small_dir, "reviews")
    texts = {row["review_id"]: row["review"] for row in reviews}
    labels = {row["review_id"]: int(row["sentiment"] == "positive") for row in reviews}
    assert_prepared(
        preparation.prepare_dataset(spark, small_dir), texts, labels, 10_000, 200
    )


def test_prepare_custom_corpus_uses_custom_columns_and_limits(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    labels = {
        row["doc_id"]: int(row["toxic"] == 1)
        for row in read_rows(small_dir, "labels")
        if row["doc_id"] in texts
    }
    assert_prepared(
        preparation.prepare_custom_corpus(spark, small_dir), texts, labels, 1_000, 100
    )


def test_saved_dataset_loads_with_reports_and_is_overwritten_on_rerun(spark, tmp_path):
    reviews = make_df(spark, "reviews", awkward.TABLES["reviews"])
    options = Preparation(max_words=20, max_len=8)
    prepare_dataset(reviews.limit(5), str(tmp_path))
    prepare_dataset(reviews, str(tmp_path), options)
    dataset = Dataset.load(spark, str(tmp_path))
    assert (dataset.preparation, dataset.sizes) == (
        options,
        {"train": 29, "val": 5, "test": 9},
    )
    assert (
        dict(collect_sorted_rows(dataset.report("split_summary"), "split", "n_rows"))
        == dataset.sizes
    )
    assert collect_sorted_rows(
        dataset.report("vocabulary_sizes"), "final_vocab_size", "embedding_rows"
    ) == [(20, 21)]
    assert spark.read.parquet(f"{dataset.folder}/rows/split=val").count() == 5
    texts = {row[0]: row[2] for row in awkward.TABLES["reviews"]}
    assert_prepared(
        dataset.rows,
        texts,
        {row[0]: row[3] == "positive" for row in awkward.TABLES["reviews"]},
        20,
        8,
    )


def test_dataset_is_reused_only_for_same_rows_and_options(spark, tmp_path):
    reviews = make_df(spark, "reviews", awkward.TABLES["reviews"][:10])
    options = Preparation(max_words=20, max_len=8)
    first = prepare_or_reuse(reviews, str(tmp_path), options)
    assert (
        prepare_or_reuse(reviews.repartition(3), str(tmp_path), options).folder
        == first.folder
    )
    relabelled = reviews.withColumn("sentiment", lit("positive"))
    second = prepare_or_reuse(relabelled, str(tmp_path), options)
    third = prepare_or_reuse(relabelled, str(tmp_path), replace(options, seed=1))
    assert len({first.folder, second.folder, third.folder}) == 3


@pytest.mark.parametrize(
    "options",
    [{"max_words": 1}, {"max_len": 0}, {"test_size": 0.9}, {"val_size": -0.1}],
)
def test_rejects_invalid_preparation_options(options):
    with pytest.raises(ValueError):
        Preparation(**options)


def test_class_sizes_are_saved_for_both_classes(spark, tmp_path):
    reviews = make_df(
        spark,
        "reviews",
        [(1, 1, "a", "negative"), (2, 1, "b", "Positive"), (3, 1, None, None)],
    )
    assert collect_sorted_rows(report_class_sizes(reviews, str(tmp_path))) == [
        (0, 3, "negative"),
        (1, 0, "positive"),
    ]


def test_train_split_is_evenly_partitioned_across_cores(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    texts = spark.range(400 * n_cores).selectExpr(
        "id AS review_id", "sha2(string(id), 512) AS review"
    )
    reviews = texts.withColumn("sentiment", when(col("review_id") % 2 == 0, "positive"))
    dataset = prepare_dataset(
        reviews, str(tmp_path), Preparation(max_words=30, max_len=4)
    )
    partition_sizes = (
        dataset.split("train").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        max(row["count"] for row in partition_sizes)
        < 1.3 * dataset.sizes["train"] / n_cores
    )
    assert sorted(row.review_id for row in dataset.rows.collect()) == list(
        range(400 * n_cores)
    )

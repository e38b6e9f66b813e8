"""Tests for CSV ingestion and export. All input files are synthetic, and many are deliberately malformed."""

import gzip
import os
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.support import make_df, read_rows, collect_sorted_rows
from tonemill.config import CorpusColumns
from tonemill.plans.ingest import ingest_files, ingest_uploads, load_corpus
from tonemill.queries import loading
from tonemill.sources.corpus_csv import export_csv, read_csv, read_export
from tonemill.sources.csv_records import CsvRecords, read_file_ranges
from tonemill.sources.uploads import (
    get_accepted_records,
    get_upload_statuses,
    list_uploads,
    parse_uploads,
)

RECORD_COLUMNS = ("file_id", "record_no", "review", "sentiment")


def make_uploads_df(spark, texts):
    return make_df(
        spark,
        "review_files",
        [(i, f"{i}.csv", None, text) for i, text in texts.items()],
    )


def expected_records(texts):
    return [
        (i, *record)
        for i in sorted(texts)
        for record in brute_force.parse_valid_reviews(texts[i]) or []
    ]


@pytest.fixture
def small_splits(spark):
    """Lower the maximum partition size so that even small files are split across tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def make_adversarial_csv(seed):
    """Generate CSV text with stray quotes and multiline quoted fields whose lines resemble records."""
    fragments = [
        '"a\nb,positive\n"',
        '"\n\n""\n"',
        '5" tall',
        '"',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "é😀",
        "NA",
        "x",
    ]
    text = "\ufeff\nreview,sentiment\r\n" + "".join(
        random.Random(seed).choices(fragments, k=3_000)
    )
    return text + ("end" if brute_force.parse_csv_records(text) else '"')


@pytest.mark.parametrize("range_bytes", [1_000, 1], ids=["in place", "line by line"])
def test_parsing_matches_brute_force_on_random_files(spark, range_bytes):
    headers = [
        "review,sentiment\n",
        '\ufeff\r\n"sentiment",x,review,review\r\n',
        "review\n",
        "review,sentiment",
        "",
    ]
    fragments = [*'"",,\n\r a\\😀\ufeff', '""', "\r\n", "NA", '"x"', "null"]
    rng = random.Random(1)
    texts = {
        i: rng.choice(headers) + "".join(rng.choices(fragments, k=rng.randrange(16)))
        for i in range(6_000)
    }
    parsed = parse_uploads(make_uploads_df(spark, texts), range_bytes=range_bytes)
    assert collect_sorted_rows(
        get_accepted_records(parsed), *RECORD_COLUMNS
    ) == expected_records(texts)
    is_accepted = {
        i: reason is None
        for i, reason in collect_sorted_rows(
            get_upload_statuses(parsed), "file_id", "reason"
        )
    }
    assert is_accepted == {
        i: brute_force.parse_valid_reviews(text) is not None
        for i, text in texts.items()
    }


def test_sample_uploads_match_brute_force(spark, medium_dir):
    texts = {
        row["file_id"]: row["csv_text"] for row in read_rows(medium_dir, "review_files")
    }
    accepted = expected_records(texts)
    assert collect_sorted_rows(loading.ingest_review_csv(spark, medium_dir)) == accepted

    valid_texts = [
        text
        for text in texts.values()
        if brute_force.parse_valid_reviews(text) is not None
    ]
    report = loading.rejected_uploads(spark, medium_dir).collect()
    assert sum(row.n_files for row in report if not row.n_records) == len(texts) - len(
        valid_texts
    )
    n_records = sum(
        len(brute_force.parse_csv_records(text)) - 1 for text in valid_texts
    )
    assert sum(row.n_records for row in report) == n_records - len(accepted)


def test_large_files_and_fields_do_not_overflow_the_stack(spark):
    text = (
        "review,sentiment\n" + "a,b\n" * 50_000 + '"' + 'x""\n' * 50_000 + '",positive'
    )
    records_df = get_accepted_records(parse_uploads(make_uploads_df(spark, {1: text})))
    assert tuple(records_df.selectExpr("count(*)", "max(length(review))").first()) == (
        50_001,
        150_000,
    )


def test_ingest_quarantines_with_reasons_and_is_idempotent(spark, tmp_path):
    first_batch = {
        1: "review,sentiment\nfine,positive\na,b,c\nshort",
        2: "",
        3: 'review,sentiment\n"cut',
        4: "review\n",
    }
    ingest_uploads(make_uploads_df(spark, first_batch), str(tmp_path))
    tables = ingest_uploads(
        make_uploads_df(
            spark, {1: first_batch[1], 5: "sentiment,review\nnegative,dull"}
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(tables.read("corpus"), *RECORD_COLUMNS) == [
        (1, 1, "fine", "positive"),
        (1, 3, "short", None),
        (5, 1, "dull", "negative"),
    ]
    assert collect_sorted_rows(
        tables.read("quarantine"), "file_id", "record_no", "reason"
    ) == [
        (1, 2, "record has more fields than the header"),
        (2, 0, "file is empty"),
        (3, 0, "file ends inside quotes"),
        (4, 0, "header has no column sentiment"),
    ]


def test_files_split_across_partitions_preserve_record_numbers(
    spark, tmp_path, small_splits
):
    texts = {
        "a.csv": make_adversarial_csv(1),
        "b.csv": make_adversarial_csv(2),
        "cut.csv": make_adversarial_csv(3) + ',"',
        "none.csv": "\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in texts.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    partition_ids_df = (
        read_file_ranges(spark, f"{tmp_path}/in/a.csv")
        .select(spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() >= 5

    tables = ingest_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", range_bytes=50)
    assert collect_sorted_rows(
        tables.read("corpus"), "file_name", *RECORD_COLUMNS[1:]
    ) == expected_records(texts)
    reasons = [None, None, "file ends inside quotes", "file is empty"]
    assert collect_sorted_rows(tables.read(), "file_name", "reason") == list(
        zip(texts, reasons)
    )


def test_unterminated_quote_does_not_load_whole_file_into_one_task(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'review,sentiment\n"open\n' + "fine,positive\n" * 5_000
    )
    parsed = CsvRecords.of(read_file_ranges(spark, str(tmp_path), range_bytes=100))
    assert parsed.files.first().is_cut_off and len(parsed.records.first().record) < 100


def test_read_csv_numbers_rows_across_files_and_rejects_invalid_files(
    spark, tmp_path, small_splits
):
    (tmp_path / "a.csv").write_text(
        ",review\n" + "".join(f'{i},"line {i}\nand one more"\n' for i in range(1, 301))
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b',"review"\r\n301\r\n302,last,surplus')
    )
    df = read_csv(spark, str(tmp_path), number_as="number")
    assert df.columns == ["_c0", "review", "number"]
    lines = [f"line {i}\nand one more" for i in range(1, 301)] + [None, "last"]
    assert collect_sorted_rows(df, "number", "_c0", "review") == [
        (i, str(i), line) for i, line in enumerate(lines, 1)
    ]
    for content, message in [
        ("other\n", "c.csv has the header"),
        (',review\n1,"cut', "c.csv ends inside quotes"),
    ]:
        (tmp_path / "c.csv").write_text(content)
        with pytest.raises(ValueError, match=message):
            read_csv(spark, str(tmp_path))


def test_review_ids_follow_file_arrival_order(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for mtime_offset, name in enumerate("fbdaec"):
        (tmp_path / f"in/{name}.csv").write_text(f"review,sentiment\n{name},positive")
        os.utime(tmp_path / f"in/{name}.csv", (1e9 + mtime_offset, 1e9 + mtime_offset))
    ingest_files(spark, f"{tmp_path}/in", f"{tmp_path}/corpus")
    assert collect_sorted_rows(
        load_corpus(spark, f"{tmp_path}/corpus"), "review_id", "review"
    ) == list(enumerate("fbdaec", 1))


@pytest.mark.parametrize("reader", [read_csv, list_uploads, load_corpus])
def test_readers_raise_on_missing_input(spark, tmp_path, reader):
    with pytest.raises(ValueError, match="No path was given"):
        reader(spark, None)
    with pytest.raises(FileNotFoundError, match="Cannot find"):
        reader(spark, str(tmp_path / "absent*.csv"))


def test_export_round_trip_preserves_special_characters(spark, tmp_path):
    fragments = [*'"",\n\r \t\\#a😀\x00\ufeff\x85', "\r\n", '""', "NA", "None"]
    rng = random.Random(2)

    def random_value():
        return (
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            if rng.random() < 0.95
            else None
        )

    rows = [(i, random_value(), random_value()) for i in range(4_000)]
    schema = "id long, review string, sentiment string"
    export_csv(make_df(spark, schema, [(-1, "an earlier export", "x")]), str(tmp_path))
    export_csv(make_df(spark, schema, rows), str(tmp_path))
    expected = [
        (i, *(None if v in brute_force.NULL_MARKERS else v for v in values))
        for i, *values in rows
    ]
    assert collect_sorted_rows(read_export(spark, str(tmp_path), schema)) == expected


def test_load_corpus_assigns_ids_in_csv_row_order(spark, tmp_path):
    path = tmp_path / "corpus.csv"
    path.write_bytes(
        b'review,sentiment\r\n"say ""hi"", twice",positive\r\nNA,negative\r\n'
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            load_corpus(spark, str(path)), "review_id", "review", "sentiment"
        )
    ] == [
        ('say "hi", twice', "positive"),
        (None, "negative"),
    ]
    with pytest.raises(ValueError, match="lacks the columns"):
        load_corpus(spark, str(path), CorpusColumns(text="body"))

"""Tests for parsing CSV files using each file's own header. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from hashlib import sha256

import pytest

from cashtide.jobs.ingestion import ingest_files
from cashtide.operators.line_parsing import parse_numbered_lines
from cashtide.plans import files, files_sql, scoring, scoring_sql, streams
from cashtide.schema import TEXT_IDS
from cashtide.sources.transaction_files import (
    read_transaction_files,
    write_transaction_files,
)
from cashtide.sources.warehouse import Warehouse
from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_inbox,
    to_money,
)
from tests.warehouses import write_warehouse


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    reason_by_line = {
        "x,x,pos,x": "bad_shape",
        '1,2016-08-01,"pos,1,1': "bad_shape",
        '1,2016-08-01,p"s,1,1': "bad_shape",
        "x,x,pos,x,x": "bad_user_id",
        HEADER: "bad_user_id",
        "1,2016-02-30,pos,x,x": "bad_date",
        "1,0000-01-01,pos,1,1": "bad_date",
        "1,2016-08-01,pos,3.5,x": "bad_mcc_group",
        '1,2016-08-01,pos,3.0,"1,204.50"': "bad_amount",
    }
    parsed = parse_numbered_lines(
        make_inbox(
            spark,
            {"a": [HEADER, *reason_by_line, "", "NA,,NaN,,"], "b": ["user_id", "1"]},
        )
    )
    expected = [("a", *entry) for entry in reason_by_line.items()] + [
        ("b", "1", "missing_column")
    ]
    assert_same_rows(parsed.rejected, expected)
    assert_same_rows(parsed.accepted, [("a", None, None, None, None, None)])
    assert_same_rows(parsed.file_counts, [("a", 1, len(reason_by_line)), ("b", 0, 1)])


def test_quoted_csv_fields_round_trip(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices('a,"\\ é\t', k=rng.randint(1, 8))) for _ in range(500)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [text, user_id, "", text, "", ""] for user_id, text in enumerate(texts)
    )
    lines = [f"memo,{HEADER}", *buffer.getvalue().splitlines()]
    accepted_df = parse_numbered_lines(make_inbox(spark, {"a": lines})).accepted
    assert_same_rows(
        accepted_df.select("user_id", "transaction_type"), enumerate(texts)
    )


def test_reads_mixed_column_orders_line_endings_and_compression(spark, tmp_path):
    csv_with_bom = f"{HEADER}\r\n1,2016-08-01,pos,7.0,2.5\r\n".encode("utf-8-sig")
    (tmp_path / "a b+c%.csv").write_bytes(csv_with_bom)
    (tmp_path / "deep").mkdir()
    reordered_header = (
        ",amount_internal_currency,mcc_group,transaction_type,transaction_date,user_id"
    )
    gzipped_csv = gzip.compress(
        f"{reordered_header}\n0,-3,NA,wag,2016-08-02 10:00:00,2".encode()
    )
    (tmp_path / "deep" / "b.csv.gz").write_bytes(gzipped_csv)
    parsed = read_transaction_files(spark, str(tmp_path))
    assert_same_rows(
        parsed.accepted,
        [
            ("a b+c%.csv", 1, day("2016-08-01"), "pos", 7, to_money(2.5)),
            ("b.csv.gz", 2, day("2016-08-02"), "wag", None, to_money(-3)),
        ],
    )
    assert parsed.rejected.isEmpty()


def test_file_split_across_partitions_has_one_header(spark, tmp_path, configure):
    lines = [
        HEADER if user_id % 100 == 0 else f"{user_id},2016-08-01,pos,1,1"
        for user_id in range(1000)
    ]
    (tmp_path / "big.csv").write_text("\n".join(lines))
    configure("spark.sql.files.maxPartitionBytes", "6000")
    parsed = read_transaction_files(spark, str(tmp_path / "big.csv"))
    assert parsed.verdicts.rdd.getNumPartitions() > 3
    assert_same_rows(parsed.file_counts, [("big.csv", 990, 9)])
    assert_same_rows(parsed.rejected, [("big.csv", HEADER, "bad_user_id")] * 9)


def test_chunked_files_parse_same_as_source_lines(spark, awkward_dir, tmp_path):
    lines_df = Warehouse(spark, awkward_dir).inbox_lines
    folder = str(tmp_path / "inbox")
    write_transaction_files(lines_df, folder, lines_per_piece=4)
    from_files = read_transaction_files(spark, folder)
    from_table = parse_numbered_lines(lines_df)
    assert (
        len(list(tmp_path.glob(f"inbox/piece=*-{sha256(b'plain.csv').hexdigest()}")))
        > 5
    )
    assert_same_rows(from_files.accepted, from_table.accepted)
    assert_same_rows(from_files.rejected, from_table.rejected)
    assert_same_rows(from_files.file_counts, from_table.file_counts)


def test_reingestion_overwrites_accepted_and_quarantine_outputs(spark, tmp_path):
    input_file = tmp_path / "a.csv"
    output_dir = tmp_path / "out"
    input_file.write_text(f"{HEADER}\n1,,,,\nfirst\n")
    ingest_files(spark, str(input_file), str(output_dir))
    input_file.write_text(f"{HEADER}\n2,,,,\nsecond\n")
    accepted_df = ingest_files(spark, str(input_file), str(output_dir))
    assert_same_rows(accepted_df.select("user_id"), [(2,)])
    rejected_df = spark.read.parquet(str(output_dir / "quarantine" / "lines"))
    assert_same_rows(rejected_df, [("a.csv", "second", "bad_shape")])
    counts_df = spark.read.parquet(str(output_dir / "quarantine" / "file_counts"))
    assert_same_rows(counts_df, [("a.csv", 1, 1)])


def test_hidden_files_are_reported_and_marker_files_are_ignored(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name in ("a.csv", "_b.csv", "deep/.c.csv", "_SUCCESS"):
        (tmp_path / name).write_text(f"{HEADER}\n1,,,,\n")
    parsed = read_transaction_files(spark, str(tmp_path))
    assert_same_rows(
        parsed.file_counts, [("a.csv", 1, 0), ("_b.csv", 0, 1), (".c.csv", 0, 1)]
    )
    assert_same_rows(
        parsed.rejected.drop("file_name"), [(None, "hidden_file_name")] * 2
    )


def test_text_ids_are_preserved_verbatim(spark, tmp_path):
    user_ids = ["007", "7", "Ü 7", " a", "A", "a"]
    lines = [HEADER, *(f"{user_id},,,," for user_id in [*user_ids, ""])]
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    parsed = read_transaction_files(spark, str(tmp_path), TEXT_IDS)
    assert_same_rows(
        parsed.accepted.select("user_id"), [(user_id,) for user_id in [*user_ids, None]]
    )
    assert parsed.rejected.isEmpty()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (files.ingest_transaction_files, files_sql.ACCEPTED_ROWS),
        (scoring.batch_score, scoring_sql.INBOX_SCORES),
        (streams.score_arriving_files, scoring_sql.INBOX_SCORES_WITH_ROW_COUNTS),
    ],
    ids=["ingest", "score", "stream"],
)
def test_supports_250_byte_file_name(spark, small_dir, tmp_path, query, statement):
    file_name = "я" * 123 + ".csv"
    lines = [(file_name, 1, HEADER), (file_name, 2, "1,2016-08-01,pos,1,2.50")]
    folder = write_warehouse(tmp_path, small_dir, inbox_lines=lines)
    assert_matches_sql(query(spark, folder), folder, statement)

"""Test that large code list files are split across tasks when safe, and yield the same records split or unsplit."""

import csv

import pytest

from seriesmart.schemas import SECTOR_LIST
from seriesmart.sources.code_lists import scan_code_list

LABELS = [
    "plain",
    "with, a comma",
    'a "quoted" word',
    " padded ",
    "back\\slash",
    "Łódź",
    "",
    None,
]


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    return session


def _write_list(root, prefix, labels, header=SECTOR_LIST.columns):
    path = root / prefix / "sector_codes.csv"
    path.parent.mkdir()
    records = [(f"{n:06d}", labels[n % len(labels)]) for n in range(2000)]
    with path.open("w", newline="", encoding="utf-8") as file:
        file.write(",".join(header) + "\r\n")
        for code, label in records:
            if label is None:
                file.write(f"{code},\r\n")
            else:
                csv.writer(file, quoting=csv.QUOTE_ALL).writerow([code, label])
    return str(path), [(*record, prefix) for record in records]


def _collect_records(df):
    return [tuple(row) for row in df.orderBy("prefix", "sector_code").collect()]


def test_large_file_is_split_across_partitions(small_tasks, tmp_path):
    path, records = _write_list(tmp_path, "AA", LABELS)
    df = scan_code_list(small_tasks, SECTOR_LIST, [path])
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert _collect_records(df) == records


def test_multiline_fields_are_preserved_when_read_with_splittable_file(
    small_tasks, tmp_path
):
    splittable_path, splittable_records = _write_list(tmp_path, "AA", LABELS)
    multiline_path, multiline_records = _write_list(
        tmp_path, "BB", [*LABELS, "first\n000001,looks like a record\nlast"]
    )
    assert (
        _collect_records(
            scan_code_list(small_tasks, SECTOR_LIST, [splittable_path, multiline_path])
        )
        == splittable_records + multiline_records
    )


def test_splittable_file_with_invalid_header_is_rejected(small_tasks, tmp_path):
    path, _ = _write_list(tmp_path, "AA", LABELS, header=SECTOR_LIST.columns[::-1])
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        scan_code_list(small_tasks, SECTOR_LIST, [path]).collect()

"""Import of label files: CSV and JSON with differing headers, united by field name.

A file is one stored text, so it is parsed where its row lies, with Python's own
CSV and JSON readers over Arrow batches; files spread over the tasks.  A file that
can't be read whole gives no labels and is reported with its problem.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventloom.session import checkpoint_dir
from eventloom.sources.sinks import write_run_table
from eventloom.sources.tables import read_table

# Label columns and the field names that may hold them, the preferred one first.
FIELDS = {
    "event_id": ("uid", "event_id", "id", "url"),
    "title": ("title", "name"),
    "description": ("description", "summary", "details"),
    "location": ("location", "venue", "place", "address"),
    "start": ("start", "start_time", "startDate"),
    "url": ("url", "source_page"),
    "source": ("source", "source_page"),
    "label": ("label",),
    "is_community_event": ("is_community_event",),
    "weak_label": ("weak_label",),
}
PARSED = pa.schema([("file_id", pa.int64()), ("filename", pa.string()), ("problem", pa.string()), ("ordinal", pa.int32()),
                    *[(c, pa.string()) for c in FIELDS]])
PARSED_DDL = "file_id long, filename string, problem string, ordinal int, " + ", ".join(f"{c} string" for c in FIELDS)
BATCH_ROWS = 10_000


def csv_records(text: str) -> tuple[Iterable[str], list[dict]]:
    """Field names and records of a CSV text; empty lines don't count."""
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    lines = (r for r in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""), strict=True) if r)
    header = next(lines, None)
    if header is None:
        raise ValueError("empty file")
    records = []
    for line in lines:
        if len(line) > len(header):
            raise ValueError("record longer than the header")
        records.append(dict(zip(header, line)))
    return header, records


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def json_records(text: str) -> tuple[Iterable[str], list[dict]]:
    """Field names and records of a JSON list of objects, bare or under ``events``; numbers stay as written."""
    if not text.strip():
        raise ValueError("empty file")
    data = json.loads(text, parse_int=str, parse_float=str, parse_constant=_no_constant)
    if isinstance(data, dict):
        data = data.get("events")
    if not isinstance(data, list) or not all(isinstance(r, dict) for r in data):
        raise ValueError("no list of objects")
    return {name for record in data for name in record}, data


READERS = {"csv": csv_records, "json": json_records}


def _text(value) -> str | None:
    """A field as text; empty and null give None, characters that no encoding has give '?'."""
    if value is None or value == "":
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text.encode("utf-8", "replace").decode("utf-8")


def file_rows(file_id: int, filename: str | None, content: str | None) -> list[dict]:
    """One row per record of a readable file, else one row that names the problem."""
    key = {"file_id": file_id, "filename": filename}
    reader = READERS.get((filename or "").rpartition(".")[2].lower())
    if reader is None:
        return [key | {"problem": "unknown suffix"}]
    try:
        names, records = reader(content or "")
    except (ValueError, csv.Error, RecursionError) as e:
        return [key | {"problem": str(e) or type(e).__name__}]
    held = {column: next((f for f in fields if f in names), None) for column, fields in FIELDS.items()}
    return [key | {"ordinal": i} | {column: _text(record.get(field)) for column, field in held.items()}
            for i, record in enumerate(records)]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[dict] = []
        for file in zip(*(column.to_pylist() for column in batch.columns)):
            rows += file_rows(*file)
            if len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema=PARSED)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=PARSED)


def parse_files(files: DataFrame) -> DataFrame:
    """Label records of all files; rows with a ``problem`` stand for skipped files."""
    return files.select("file_id", "filename", "content").mapInArrow(_parse, PARSED_DDL)


def label_records(parsed: DataFrame) -> DataFrame:
    return parsed.where("problem IS NULL").select("file_id", "ordinal", *FIELDS)


def skipped_files(parsed: DataFrame) -> DataFrame:
    return parsed.where("problem IS NOT NULL").select("file_id", "filename", "problem")


def import_label_files(spark: SparkSession, root: str) -> DataFrame:
    """One label table of all readable label files."""
    return label_records(parse_files(read_table(spark, root, "label_files")))


def run_import(spark: SparkSession, root: str, out: str, run_id: str) -> tuple[str, str]:
    """Writes the label table and the report of skipped files of one run; returns their folders."""
    checkpoint_dir(spark)
    parsed = parse_files(read_table(spark, root, "label_files")).checkpoint()
    return (write_run_table(label_records(parsed), out, "imported_labels", run_id),
            write_run_table(skipped_files(parsed), out, "skipped_label_files", run_id))

"""Helpers for building small input tables and archives for tests."""

from __future__ import annotations

import io
import tarfile
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakebook.schemas import Table
from stakebook.sources.dataset import INPUT_SCHEMAS


def at(minutes: int) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def parse_delimited_rows(header: str, *lines: str) -> list[dict]:
    """Parse pipe-delimited lines into raw rows. Empty fields become null."""
    return [
        dict(
            zip(
                header.split("|"),
                [field or None for field in line.split("|")],
                strict=True,
            )
        )
        for line in lines
    ]


def typed_rows(table: Table, df: DataFrame) -> DataFrame:
    """Add a typed null column for each of the table's columns missing from ``df``."""
    missing_fields = (field for field in table.fields if field.name not in df.columns)
    return df.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {field.spark_type}) AS {field.name}"
            for field in missing_fields
        ),
    )


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet. Omitted columns are null, but filing rows get a default zip name and line number."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    rows = [
        {"zip_name": "2023q2_form13f", "line_no": line_no, **row}
        for line_no, row in enumerate(rows, 2)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_table(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def build_archive(
    filename: str, members: Mapping[str, bytes] | Sequence[tuple[str, bytes]]
) -> bytes:
    """Build a zip or tar archive based on the file extension. Member paths ending in a slash are directories."""
    buffer = io.BytesIO()
    members = members.items() if isinstance(members, Mapping) else members
    if filename.lower().endswith(".zip"):
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path, data in members:
                archive.writestr(path, data)
    else:
        with tarfile.open(
            fileobj=buffer, mode="w" if filename.endswith(".tar") else "w:gz"
        ) as archive:
            for path, data in members:
                member = tarfile.TarInfo(path)
                member.size, member.type = len(data), (
                    tarfile.DIRTYPE if path.endswith("/") else tarfile.REGTYPE
                )
                archive.addfile(member, io.BytesIO(data))
    return buffer.getvalue()


def archive_row(filename: str, content: bytes | Mapping[str, bytes]) -> dict:
    content = (
        content if isinstance(content, bytes) else build_archive(filename, content)
    )
    return {
        "filename": filename,
        "url": f"https://files.example/{filename}",
        "downloaded_at": at(0),
        "content": content,
    }


def page_row(page_id: int, html: str | None, **columns: object) -> dict:
    return {
        "page_id": page_id,
        "url": "https://files.example/a/b",
        "fetched_at": at(page_id),
        "html": html,
        **columns,
    }


def call_row(call_id: int, analysis_type: str, **columns: object) -> dict:
    defaults = {
        "created_at": at(call_id),
        "model": "small",
        "provider": "local",
        "processing_time": 1.0,
    }
    return {"call_id": call_id, "analysis_type": analysis_type, **defaults, **columns}

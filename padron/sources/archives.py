"""Spark data source for procurement archives: CSV files inside ZIP files.

    spark.dataSource.register(ArchiveLines)
    spark.read.format("archive_lines").option("path", "/data/archives").load()

Every member of every archive is one partition, read as a stream, so neither an
archive nor a member is ever held in memory. Quoted fields may hold line breaks and
the delimiter. Rows have the columns of the `order_lines` table, as text.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

COLUMNS = ["codigo", "nombre", "estado", "codigo_estado", "fecha_creacion", "monto_total_oc", "tipo_moneda_oc", "rut_sucursal",
           "nombre_proveedor", "codigo_licitacion", "codigo_producto", "nombre_producto", "especificacion_comprador",
           "cantidad", "precio_neto"]
ROWS_PER_BATCH = 10_000
csv.field_size_limit(1 << 30)


@dataclass
class Member(InputPartition):
    path: str
    name: str


def bare(header: str) -> str:
    """A header without case, spaces and underscores: MontoTotalOC and monto_total_oc are the same."""
    return re.sub(r"[\W_]", "", header.lower())


class ArchiveLines(DataSource):
    """Options: path, a folder of ZIP files; encoding, by default latin-1; delimiter, by default a semicolon."""

    @classmethod
    def name(cls) -> str:
        return "archive_lines"

    def schema(self) -> str:
        return "archive string, member string, line_no bigint, " + ", ".join(f"{c} string" for c in COLUMNS)

    def reader(self, schema) -> DataSourceReader:
        return ArchiveReader(self.options)


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict):
        path = options["path"]
        self.system, self.folder = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
        self.encoding, self.delimiter = options.get("encoding", "latin-1"), options.get("delimiter", ";")

    def partitions(self) -> list[InputPartition]:
        archives = sorted(f.path for f in self.system.get_file_info(fs.FileSelector(self.folder)) if f.path.endswith(".zip"))
        found = []
        for path in archives:
            with self.system.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
                found += [Member(path, name) for name in sorted(archive.namelist()) if name.lower().endswith(".csv")]
        return found or [Member("", "")]

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        """The rows of one member. The header is line 1; columns that it lacks are null, and so are empty fields."""
        if not partition.path:
            return
        types = pa.schema([("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), *((c, pa.string()) for c in COLUMNS)])
        with self.system.open_input_file(partition.path) as file, zipfile.ZipFile(file) as archive, archive.open(partition.name) as raw:
            lines = csv.reader(io.TextIOWrapper(raw, self.encoding, newline=""), delimiter=self.delimiter)
            place = {bare(h): k for k, h in enumerate(next(lines, []))}
            places = [place.get(bare(c)) for c in COLUMNS]
            batch: list[tuple] = []
            for number, fields in enumerate(lines, 2):
                values = [fields[k] or None if k is not None and k < len(fields) else None for k in places]
                batch.append((partition.path.rsplit("/", 1)[-1], partition.name, number, *values))
                if len(batch) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*batch), types)], schema=types)
                    batch = []
            if batch:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*batch), types)], schema=types)

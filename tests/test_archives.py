"""Reading procurement archives. The files are made up for the test."""

import zipfile
from padron.sources.archives import ArchiveLines

HEADER = "Codigo; Nombre ;MontoTotalOC;RutSucursal;CodigoProducto"


def test_folder_without_archives(spark, tmp_path):
    spark.dataSource.register(ArchiveLines)
    assert spark.read.format("archive_lines").option("path", str(tmp_path)).load().count() == 0

"""Making the package importable by the Python workers that run its Arrow functions."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_CONF = "spark.fleetbeat.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Add this package to the workers' Python path, once per application. The driver zips
    it and Spark's own file server hands it out, so no shared folder is needed."""
    app = spark.sparkContext.applicationId
    if spark.conf.get(_SHIPPED_CONF, "") == app:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="fleetbeat-package-"), "fleetbeat.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, app)

"""A SparkSession configured for workbook jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app: str = "gridloom", shuffle_partitions: int | None = None,
                extra: dict | None = None) -> SparkSession:
    """Create or reuse a session: AQE on, UTC session time, Arrow batches bounded in bytes.

    Workbooks read from a table travel to the decoders as Arrow batches of
    whole files, so batches are cut at 64 MiB as well as at 10,000 rows.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    The package is zipped into the shared folder and added with
    ``addPyFile``, so executors on any machine receive it.
    """
    import hashlib
    import io
    import os
    import posixpath
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    from gridloom.plans import storage

    root = os.path.dirname(os.path.abspath(__file__))
    entries = []
    for folder, _dirs, names in os.walk(root):
        for n in sorted(names):
            if n.endswith(".py") or n.endswith(".sql"):
                full = os.path.join(folder, n)
                entries.append((full, os.path.join("gridloom", os.path.relpath(full, root))))
    digest = hashlib.sha1()
    for full, arc in sorted(entries):
        digest.update(arc.encode())
        with open(full, "rb") as fh:
            digest.update(fh.read())
    target = posixpath.join(storage.shared_dir(spark), "gridloom", "packages",
                            f"gridloom-{digest.hexdigest()[:12]}.zip")
    if not storage.exists(target):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
            for full, arc in sorted(entries):
                zf.write(full, arc)
        staged = f"{target}.{storage.run_id()}.part"
        storage.write_bytes(staged, buf.getvalue())
        if storage.exists(target):
            storage.remove_own_file(staged)
        else:
            storage.move(staged, target)
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)

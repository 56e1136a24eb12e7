"""File system access shared by the driver and the tasks.

Paths may be plain local paths or URIs of any file system pyarrow knows
(``hdfs://``, ``s3://`` ...), so staged output written by executors is
visible to the driver that commits it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import fs as pafs


def resolve(path: str):
    """(file system, path inside it) for a local path or a URI."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def read_file(path: str) -> bytes:
    fs, p = resolve(path)
    with fs.open_input_stream(p) as fh:
        return fh.read()


def open_input(path: str):
    """A seekable binary file, so large workbooks are read part by part, not whole."""
    fs, p = resolve(path)
    return fs.open_input_file(p)


def open_output(path: str):
    fs, p = resolve(path)
    fs.create_dir(posixpath.dirname(p), recursive=True)
    return fs.open_output_stream(p)


def write_bytes(path: str, data: bytes) -> None:
    with open_output(path) as fh:
        fh.write(data)


def info(path: str):
    fs, p = resolve(path)
    return fs.get_file_info(p)


def exists(path: str) -> bool:
    return info(path).type != pafs.FileType.NotFound


def is_dir(path: str) -> bool:
    return info(path).type == pafs.FileType.Directory


def visible_entries(path: str) -> list:
    """Names directly in a folder that readers see (not starting with ``_`` or ``.``)."""
    fs, p = resolve(path)
    sel = pafs.FileSelector(p, allow_not_found=True)
    out = []
    for entry in fs.get_file_info(sel):
        name = posixpath.basename(entry.path)
        if not name.startswith(("_", ".")):
            out.append(name)
    return sorted(out)


def leftover_staging(path: str) -> list:
    """Staging folders of earlier runs below ``path`` (their names start with ``_staging-``)."""
    fs, p = resolve(path)
    sel = pafs.FileSelector(p, allow_not_found=True)
    return sorted(e.path for e in fs.get_file_info(sel)
                  if e.type == pafs.FileType.Directory and posixpath.basename(e.path).startswith("_staging-"))


def folders(path: str, prefix: str) -> list:
    """Folders directly below ``path`` whose names start with ``prefix``, by name."""
    fs, p = resolve(path)
    return sorted(e.path for e in fs.get_file_info(pafs.FileSelector(p, allow_not_found=True))
                  if e.type == pafs.FileType.Directory and posixpath.basename(e.path).startswith(prefix))


def list_files(path: str) -> list:
    """Every file below ``path`` (recursively)."""
    fs, p = resolve(path)
    sel = pafs.FileSelector(p, recursive=True, allow_not_found=True)
    return sorted(e.path for e in fs.get_file_info(sel) if e.type == pafs.FileType.File)


def move(src: str, dst: str) -> None:
    fs, s = resolve(src)
    _, d = resolve(dst)
    fs.create_dir(posixpath.dirname(d), recursive=True)
    fs.move(s, d)


COMMIT_THREADS = 32


def move_all(pairs: list) -> list:
    """Rename many (source, target) files with a bounded pool of threads; returns the targets moved.

    On object stores a rename is a copy, so a commit of many files is
    dominated by waiting; parallel renames keep it short.  On the first
    failure no further renames start, and the error is raised after the
    ones in flight finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    done: list = []
    errors: list = []

    def one(pair):
        if errors:
            return
        src, dst = pair
        try:
            if exists(dst):
                raise FileExistsError(f"{dst} already exists")
            move(src, dst)
            done.append(dst)
        except Exception as exc:
            errors.append(exc)

    with ThreadPoolExecutor(max_workers=min(COMMIT_THREADS, max(1, len(pairs)))) as pool:
        list(pool.map(one, pairs))
    if errors:
        err = errors[0]
        err.moved = done
        raise err
    return done


def make_dir(path: str) -> None:
    fs, p = resolve(path)
    fs.create_dir(p, recursive=True)


def remove_own_dir(path: str) -> None:
    """Delete a folder this library created in the same run (staging)."""
    fs, p = resolve(path)
    if fs.get_file_info(p).type == pafs.FileType.Directory:
        fs.delete_dir(p)


def remove_own_file(path: str) -> None:
    fs, p = resolve(path)
    if fs.get_file_info(p).type == pafs.FileType.File:
        fs.delete_file(p)


def run_id() -> str:
    return uuid.uuid4().hex[:16]


def run_stamp() -> str:
    """A run id that sorts by time."""
    import time

    return f"{time.time_ns():020d}-{run_id()}"


def shared_dir(spark) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    Outside a cluster (local master) an unset setting is filled with a new
    folder under the system temporary folder; on a cluster it must be set.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.replace("file:", "", 1) if d.startswith("file:/") else d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    d = tempfile.mkdtemp(prefix="gridloom-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def job_dir(spark, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    d = posixpath.join(shared_dir(spark), "gridloom", f"{name}-{run_id()}")
    make_dir(d)
    return d

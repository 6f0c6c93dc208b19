"""The shared folder jobs write their tables to.

Jobs never invent a machine-local folder on a cluster: outputs go below the folder the
cluster names in ``spark.checkpoint.dir`` (or the checkpoint directory set on the
SparkContext), which every executor can reach. A cluster job that finds neither fails
loudly; only a ``local[...]`` session, whose executors share one machine, gets a fresh
folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster folder to share: give it its own,
        # once, and record it on the session so every later job uses the same one.
        import tempfile

        folder = tempfile.mkdtemp(prefix="relkit-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach."
    )


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_folder(spark)}/relkit/{job}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, hpath = _fs_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(hpath))


def new_attempt() -> str:
    """A fresh, time-ordered folder name for one attempt at writing an output."""
    import time

    return f"attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_attempts(spark: SparkSession, folder: str, marker: str) -> list[str]:
    """Attempt folders below ``folder`` whose ``marker`` output finished, oldest first.

    An attempt stopped half-way never gets its marker's ``_SUCCESS`` and is ignored,
    so readers only ever see complete outputs.
    """
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("attempt-"):
            if is_committed(spark, f"{folder.rstrip('/')}/{name}/{marker}"):
                found.append(f"{folder.rstrip('/')}/{name}")
    return sorted(found)


def materialized(df, label: str, **options):
    """Write ``df`` once below the shared folder (with the writer's ``options``) and return it read back.

    Used where a plan must see one single evaluation of a step that is not
    repeatable row for row (partition ids, sampled range bounds): every later use
    reads the same stored rows, and a lost executor cannot change them.
    """
    spark = df.sparkSession
    path = job_folder(spark, label)
    df.write.parquet(path, **options)
    return spark.read.parquet(path)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of finished queries, which it does once their plans are collected."""
    spark.sparkContext._jvm.System.gc()


class PassingTable:
    """A large table that a job needs for a few steps only.

    ``with PassingTable(df, label) as table:`` writes ``df`` like :func:`materialized` and
    removes the written folder at the end of the block. Everything that reads ``table`` must be
    written by then.
    """

    def __init__(self, df, label: str):
        self._df, self._spark = df, df.sparkSession
        self._path = job_folder(self._spark, label)

    def __enter__(self):
        self._df.write.parquet(self._path)
        return self._spark.read.parquet(self._path)

    def __exit__(self, *error) -> None:
        fs, folder = _fs_path(self._spark, self._path)
        fs.delete(folder, True)
        free_shuffle_files(self._spark)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (none if it does not exist), sorted."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


# --- labelled outputs and their snapshots ----------------------------------------
#
# Jobs that add output in labelled steps (load runs, stream micro-batches) keep each
# step in ``<folder>/<label>/attempt-*``. A snapshot folder ``<label>-upto`` holds the
# union of the steps that its ``covers`` folder names, each by an empty file; once it
# commits, readers take it in place of those steps, so the number of folders a reader opens
# stays small however long the job has been adding steps.

SNAPSHOT_SUFFIX = "-upto"


def _committed(spark: SparkSession, folder: str, marker: str) -> tuple[dict[str, str], str | None]:
    """Every step's committed attempt by label, and the label of the latest snapshot."""
    done = {}
    for label in list_folders(spark, folder):
        attempts = committed_attempts(spark, f"{folder.rstrip('/')}/{label}", marker)
        if attempts:
            done[label] = attempts[-1 if label.endswith(SNAPSHOT_SUFFIX) else 0]
    snaps = [label for label in done if label.endswith(SNAPSHOT_SUFFIX)]
    return done, max(snaps, key=lambda label: done[label].rpartition("/")[2], default=None)


def _covered(spark: SparkSession, attempt: str) -> set[str]:
    """The labels of the steps that the snapshot in ``attempt`` holds."""
    fs, hpath = _fs_path(spark, f"{attempt}/covers")
    return {status.getPath().getName() for status in fs.listStatus(hpath)}


def committed_labels(spark: SparkSession, folder: str, marker: str) -> dict[str, str]:
    """Label -> committed attempt folder of each step below ``folder``, in label order,
    with the latest committed snapshot standing in for the steps it covers."""
    done, snap = _committed(spark, folder, marker)
    if snap is None:
        return done
    covered = _covered(spark, done[snap])
    out = {snap: done[snap]}
    out.update({label: a for label, a in done.items()
                if not label.endswith(SNAPSHOT_SUFFIX) and label not in covered})
    return out


def label_done(spark: SparkSession, folder: str, label: str, marker: str) -> str | None:
    """The attempt folder holding step ``label`` (its own or a snapshot's), if any."""
    done, snap = _committed(spark, folder, marker)
    if snap is not None and label in _covered(spark, done[snap]):
        return done[snap]
    return done.get(label)


def compact_labels(spark: SparkSession, folder: str, marker: str,
                   outputs: list[str]) -> str | None:
    """Write a snapshot of every committed step below ``folder``; returns its folder.

    Each of ``outputs`` is the union of that output over the steps; ``marker`` is
    written last and commits the snapshot. The steps stay where they are (readers
    simply stop opening them). Nothing is written when there are fewer than two
    folders to fold.
    """
    done = committed_labels(spark, folder, marker)
    if len(done) < 2:
        return None
    covered = {label for label in done if not label.endswith(SNAPSHOT_SUFFIX)}
    for label, attempt in done.items():
        if label.endswith(SNAPSHOT_SUFFIX):
            covered |= _covered(spark, attempt)
    attempt = f"{folder.rstrip('/')}/{max(covered)}{SNAPSHOT_SUFFIX}/{new_attempt()}"
    for label in covered:
        fs, hpath = _fs_path(spark, f"{attempt}/covers/{label}")
        fs.createNewFile(hpath)
    for out in [o for o in outputs if o != marker] + [marker]:
        spark.read.parquet(*[f"{a}/{out}" for a in done.values()]).write.parquet(
            f"{attempt}/{out}")
    return attempt


# --- small files --------------------------------------------------------------------

def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder`` (none if it does not exist), sorted."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    return spark.read.text(path, wholetext=True).first()[0]


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Make a small file in one step; one that exists already stays as it is."""
    fs, target = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)

import numpy as np
import pytest
from pyarrow import fs

from staycast.llm import task_files
from staycast.llm.task_files import create_file, map_arrays, save_arrays
from staycast.llm.warc import read_warc, write_warc


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
@pytest.mark.parametrize("folder", ["run#1", "run?1", "run 1", "run%201", "語料"])
def test_special_characters_in_paths_are_treated_literally(tmp_path, scheme, folder):
    path = f"{scheme}{tmp_path}/{folder}/shard"
    save_arrays(path, counts=np.arange(3))
    assert [file for file in tmp_path.rglob("*") if file.is_file()] == [
        tmp_path / folder / "shard"
    ]
    assert map_arrays(path)["counts"].tolist() == [0, 1, 2]


def test_warc_round_trips_with_url_characters_in_path(spark, tmp_path):
    records = spark.createDataFrame(
        [("<urn:one>", b"body")], "record_id string, payload binary"
    )
    output_dir = write_warc(records.coalesce(1), f"{tmp_path}/crawl #1 at 100%25")
    result = read_warc(spark, output_dir).select("record_id", "payload", "error")
    assert result.collect() == [("<urn:one>", b"body", None)]


def test_remote_arrays_are_memory_mapped_from_local_copy(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(task_files, "_locate", lambda path: (remote_fs, path))
    path = f"{tmp_path.name}/shard"
    save_arrays(
        path, keys=np.arange(100_000, dtype=np.uint64), none=np.zeros(0, np.uint8)
    )
    mapped = map_arrays(path)
    (tmp_path / path).write_bytes(b"")
    assert np.array_equal(mapped["keys"], np.arange(100_000)) and not len(
        mapped["none"]
    )
    assert not mapped["keys"].flags.writeable


def test_interrupted_write_leaves_existing_file_intact(tmp_path):
    with create_file(f"{tmp_path}/shard") as sink:
        sink.write(b"whole")
    with pytest.raises(InterruptedError), create_file(f"{tmp_path}/shard") as sink:
        sink.write(b"ha")
        raise InterruptedError
    assert (tmp_path / "shard").read_bytes() == b"whole"

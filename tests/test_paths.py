import os

from silverline import paths


def test_fresh_dirs_are_new_and_under_the_shared_folder(spark):
    a, b = paths.fresh_dir(spark, "x"), paths.fresh_dir(spark, "x")
    assert a != b and not paths.exists(spark, a)
    assert a.startswith(paths.checkpoint_root(spark))


def test_hidden_files_do_not_count_as_a_table(spark, scratch):
    path = f"{scratch}/t"
    os.makedirs(f"{path}/_loads/run")
    open(f"{path}/_SUCCESS", "w").close()
    open(f"{path}/_loads/run/a.json", "w").close()
    assert not paths.has_data_files(spark, path)
    os.makedirs(f"{path}/part=1")
    open(f"{path}/part=1/x.parquet", "w").close()
    assert paths.has_data_files(spark, path)


def test_markers_are_written_once_and_listed(spark, scratch):
    paths.write_marker(spark, f"{scratch}/m/a.json", '{"a": 1}')
    assert paths.list_names(spark, f"{scratch}/m") == ["a.json"]
    assert paths.read_text(spark, f"{scratch}/m/a.json") == '{"a": 1}'
    try:
        paths.write_marker(spark, f"{scratch}/m/a.json", "{}")
        raised = False
    except Exception:
        raised = True
    assert raised
    assert paths.list_names(spark, f"{scratch}/missing") == []

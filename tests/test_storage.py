"""Where jobs write: the shared root comes from the session, names never repeat."""

from __future__ import annotations

from wharf.storage import new_version_dir, shared_root, unique_name


def test_shared_root_is_the_session_checkpoint_folder(spark):
    assert shared_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_unique_names_do_not_repeat_and_stay_path_safe():
    names = {unique_name("a b/c") for _ in range(200)}
    assert len(names) == 200
    assert all("/" not in n and " " not in n and n.startswith("a_b_c-") for n in names)


def test_version_folders_sit_under_the_table_root():
    v = new_version_dir("/warehouse/nps/")
    assert v.startswith("/warehouse/nps/v-") and v.count("/") == 3

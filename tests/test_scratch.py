"""What becomes of the folder for intermediate data when a program ends."""

import atexit
from pathlib import Path
from unittest.mock import Mock

import pytest

from clubmart.scratch import get_shared_dir


@pytest.mark.parametrize("is_given", [False, True])
def test_only_a_folder_that_the_run_made_is_removed(tmp_path, monkeypatch, is_given):
    session, at_exit = Mock(), Mock()
    session.sparkContext.master = "local[2]"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = str(tmp_path) if is_given else None
    monkeypatch.setattr(atexit, "register", at_exit)

    folder = Path(get_shared_dir(session))
    (folder / "step").touch()
    for (function, *arguments), options in at_exit.call_args_list:
        function(*arguments, **options)
    assert folder.exists() == is_given

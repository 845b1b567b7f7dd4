import pytest

from lateboard.catalog import JOBS
from lateboard.cli import main


def test_list_command_prints_every_job(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


@pytest.mark.parametrize("job, setting", [("delay_by_hour", "seed=1")])
def test_run_command_rejects_unsupported_settings(job, setting):
    with pytest.raises(SystemExit):
        main(["run", job, "anywhere", "--model", setting])

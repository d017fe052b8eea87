"""The command line lists every job and runs one."""

from vaultkit.cli import jobs, main


def test_lists_the_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "satellite_history:" in out and "load_flight_vault:" in out
    assert len(jobs()) >= 68


def test_runs_a_job_into_a_folder(spark, data_dir, scratch):
    assert main(["run", "hub_unique", f"{data_dir}/sf0.001", "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == spark.read.parquet(
        f"{data_dir}/sf0.001/flight.parquet").selectExpr("AirlineCode", "FlightNumber", "ScheduledDepartureTime").distinct().count()


def test_example_model_file_is_the_declared_model():
    import json
    import pathlib

    from vaultkit.plans.flightsearch import FLIGHT_SEARCH_DESCRIPTION
    from vaultkit.plans.model import model_from_dict

    path = pathlib.Path(__file__).resolve().parents[1] / "examples" / "flight_search_model.json"
    description = json.loads(path.read_text())
    assert description == FLIGHT_SEARCH_DESCRIPTION
    model = model_from_dict(description)
    assert [e.name for e in model.entities][:2] == ["Airport", "Flight"] and len(model.links) == 4

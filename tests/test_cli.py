import pytest

from assaylake.cli import main
from assaylake.plans import clinical
from tests.comparison import assert_same_rows
from tests.rows import write_input_file


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("search_by_structure ") for line in lines) and all(
        line.endswith(".") for line in lines
    )


def test_run_writes_parquet_output(spark, small_data, tmp_path):
    main(
        [
            "run",
            "trials_by_phase",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        clinical.trials_by_phase(spark, small_data),
    )
    with pytest.raises(SystemExit, match="stores no tables"):
        main(
            [
                "run",
                "trials_by_phase",
                "--data",
                small_data,
                "--warehouse",
                str(tmp_path),
            ]
        )


def test_setup_and_search_with_morgan_featurizer(spark, small_data, tmp_path, capsys):
    write_input_file(
        tmp_path,
        "raw_structures",
        [
            {"record_id": i, "smiles": s}
            for i, s in enumerate(["CCO", "?", "Oc1ccccc1"])
        ],
    )
    index_args = ["--warehouse", str(tmp_path / "tables"), "--featurizer", "morgan"]
    source_args = [
        "--records",
        str(tmp_path / "raw_structures.parquet"),
        "--atom-types",
        f"{small_data}/atom_types.parquet",
    ]
    with pytest.raises(SystemExit, match="no index"):
        main(["search", *index_args, "--smiles", "C"])
    main(["setup", *index_args, *source_args, "--published-logp"])
    main(
        [
            "search",
            *index_args,
            "--smiles",
            "C1=CC=CC=C1O",
            "--results",
            "1",
            "--score",
            "tanimoto",
            "--output",
            str(tmp_path / "hits"),
        ]
    )
    expected = [
        (0, 1, "ZINC000000000002", "Oc1ccccc1", 94.11, 1.3922, "for-sale", 1.0, None)
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "hits")), expected)

    main(["search", *index_args, "--smiles", "C1CC"])
    assert "Error: Invalid SMILES string: C1CC" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="holds 'morgan-r2-1024'"):
        main(["search", *index_args, "--featurizer", "circular", "--smiles", "C"])

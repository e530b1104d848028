"""Tests for importing raw text files into source tables."""

import gzip
from datetime import datetime

import pytest

from examlake.cli import main
from examlake.schema import CORE_COLUMNS
from examlake.session import session_defaults
from examlake.sources.dataset import read_source, read_year
from examlake.sources.importing import import_table
from tests.support import assert_rows


def test_import_preserves_bytes_and_line_numbers_across_splits(spark, tmp_path):
    # Synthetic data with deliberately mixed encodings and malformed lines.
    files = {
        "large.csv": [
            f"{i};São".encode("latin-1" if i % 2 else "utf-8") for i in range(3000)
        ],
        "50% of a+b.csv": [b"A;B", b"", b'"x\ry', b"\xff\x00", b"A;B"],
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "large.csv").write_bytes(b"\n".join(files["large.csv"]))
    (landing_dir / "50% of a+b.csv").write_bytes(
        b"\r\n".join([*files["50% of a+b.csv"], b""])
    )
    (landing_dir / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    files["packed.csv.gz"] = [b"one", b"two"]

    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        import_table(spark, str(landing_dir), str(tmp_path), "delivery_lines")
    assert_rows(
        read_source(spark, str(tmp_path), "delivery_lines"),
        [
            (name, line_number, line)
            for name, lines in files.items()
            for line_number, line in enumerate(lines, 1)
        ],
    )


def test_import_resolves_columns_by_name_and_casts_types(spark, tmp_path):
    header = [
        "EXTRA",
        "PUBLISHED_AT",
        "CHANGED_AT",
        "CORRECTION_ID",
        "CHANGE_TYPE",
        "REASON",
    ]
    fields = [
        "x",
        "2023-02-02 00:00:00",
        "2023-02-01T10:30:00",
        "7",
        "U",
        "",
        *["007"] * 14,
    ]
    path = tmp_path / "corrections.csv"
    path.write_text(f"{';'.join([*header, *CORE_COLUMNS])}\n{';'.join(fields)}\n")
    arguments = ["import", "corrections", str(path), "--data", str(tmp_path)]

    main(arguments)
    with pytest.raises(Exception, match="already exists"):
        main(arguments)
    main([*arguments, "--append"])
    imported_df = read_source(spark, str(tmp_path), "corrections")
    assert_rows(
        imported_df.select("correction_id", "changed_at", "nu_inscricao", "reason"),
        [(7, datetime(2023, 2, 1, 10, 30), "007", None)] * 2,
    )


def test_import_error_names_missing_column(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_text("FIELD_NAME;CODE\ntp_sexo;F\n")
    with pytest.raises(ValueError, match="lacks code_label"):
        import_table(spark, str(path), str(tmp_path), "code_labels")


def test_importing_new_year_preserves_undeclared_columns(spark, tmp_path):
    path = tmp_path / "year.csv"
    path.write_text(f"Q099;{';'.join(CORE_COLUMNS)}\nnew;{';'.join(['007'] * 14)}\n")
    main(["import", "microdata_2023", str(path), "--data", str(tmp_path)])
    imported_df = read_year(spark, str(tmp_path), 2023)
    assert imported_df.columns == ["q099", *CORE_COLUMNS]
    assert_rows(imported_df, [("new", *["007"] * 14)])
    with pytest.raises(ValueError, match="not a source table"):
        import_table(spark, str(path), str(tmp_path), "microdata")

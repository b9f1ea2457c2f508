"""Export DataFrames as folders of plain part files for downstream systems."""

from uuid import uuid4

from pyspark.sql import DataFrame

from tillhouse.sources.files import Files, write_files
from tillhouse.sources.storage import Location

_MARKER_FILE = "_EXPORT"


def replace_export(
    df: DataFrame, target: str, job_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the ``target`` folder with ``df`` and return a DataFrame over the written files.

    Files are staged in the sibling folder ``_<name>.exports`` and then swapped into place, so readers never
    see a mix of two runs. The previous export is kept in that sibling folder for the retention job. Raises
    ``FileExistsError`` if ``target`` contains anything other than an export of ``job_name``.
    """
    spark = df.sparkSession
    folder = Location(spark, target)
    if folder.count("*"):
        is_owned_by_job = (folder / _MARKER_FILE).exists() and (
            folder / _MARKER_FILE
        ).read_text() == job_name
        if not is_owned_by_job or folder.count("[!_.]*") > folder.count("part-*"):
            raise FileExistsError(
                f"{folder.uri} holds files that are not an export of {job_name}"
            )

    parent, _, name = folder.uri.rpartition("/")
    exports_folder = Location(spark, f"{parent}/_{name}.exports")
    staging_folder = exports_folder / f"draft-{uuid4().hex}"
    write_files(df, staging_folder, file_format)
    (staging_folder / _MARKER_FILE).create_text(job_name)
    if folder.exists():
        folder.move_to(exports_folder / f"replaced-{uuid4().hex}")
    staging_folder.move_to(folder)
    return Files(spark, [folder.uri], df.schema, file_format).read()

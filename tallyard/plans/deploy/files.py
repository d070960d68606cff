"""Filters for `stored_files`, the listing of each environment's remote storage and local folders."""

from pyspark.sql import DataFrame

FILE_KEY = ["env_id", "file_path"]
WORKFLOW_FOLDER = "dags/"
PLUGIN_FOLDER = "plugins/"
REQUIREMENTS_PATH = "requirements/requirements.txt"


def filter_by_side(files: DataFrame, side: str, folder: str = "") -> DataFrame:
    """Return the 'remote' or 'local' files at any depth under `folder`."""
    return files.filter(
        (files["side"] == side) & files["file_path"].startswith(folder)
    ).drop("side")


def remote_requirements(files: DataFrame) -> DataFrame:
    """Return the readable remote requirements files, which can replace the local ones."""
    return filter_by_side(files, "remote").filter(
        f"file_path = '{REQUIREMENTS_PATH}' AND file_bytes IS NOT NULL"
    )

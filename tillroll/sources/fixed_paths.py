"""Write tables to file paths that are stable across runs, so downstream tools only need to be configured once."""

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import run_concurrently
from tillroll.sources.location import Location, TemporaryFolder

Writer = Callable[[DataFrame, str], None]


def overwrite_tables(
    spark: SparkSession,
    folder: str,
    builders: Mapping[str, Callable[[], DataFrame]],
    writer: Writer,
    extension: str,
) -> None:
    """Build each table and overwrite its files at `<folder>/<name>/part-<number>.<extension>`.

    All tables are first written to a hidden staging folder, so a failure during staging leaves the previous output
    intact. Output files are never deleted: if a table now needs fewer files, the rest are overwritten with zero rows.
    """
    staging_folder = TemporaryFolder(spark, folder, prefix="_draft")

    def stage_table(name: str) -> DataFrame:
        df = builders[name]()
        writer(df, f"{staging_folder.uri}/{name}")
        return df

    def publish_table(name: str, df: DataFrame) -> None:
        source = staging_folder / name
        target = Location(spark, folder) / name
        staged_files = {
            f"part-{index:05d}.{extension}": file
            for index, file in enumerate(source.names())
        }
        target.make_folder()
        for target_name, file in staged_files.items():
            (source / file).move_over(target / target_name)
        existing_files = {
            file
            for file in target.names()
            if re.fullmatch(rf"part-\d+\.{extension}", file)
        }
        if stale_files := existing_files - staged_files.keys():
            empty_output = staging_folder / f"{name}-blank"
            writer(df.limit(0), empty_output.uri)
            for file in stale_files:
                (empty_output / empty_output.names()[0]).copy_over(target / file)

    try:
        staged_dfs = run_concurrently(
            spark, [partial(stage_table, name) for name in builders]
        )
        run_concurrently(
            spark,
            [
                partial(publish_table, name, df)
                for name, df in zip(builders, staged_dfs)
            ],
        )
    finally:
        staging_folder.remove()

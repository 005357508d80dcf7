"""Extract a table of delivered files into a folder."""

from uuid import uuid4

import pyarrow.fs
from pyspark.sql import DataFrame

from tillroll.sources.location import Location


def deliver_files(files_df: DataFrame, folder: str) -> str:
    """Write each row's raw `content` bytes to `<folder>/<file_id>.csv` and return the folder URI.

    Executors write each file to a temporary path and rename it when complete, so consumers watching the folder never
    see partial files. Existing files are skipped, which makes task retries idempotent. The senders' original file
    names are not used because they may not be valid paths.
    """
    target = Location(files_df.sparkSession, folder)
    target.make_folder()
    uri = target.uri.replace("s3a://", "s3://", 1).removeprefix("file:")

    def write_partition(batches):
        filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                temp_path = f"{path}/_draft-{uuid4().hex}"
                final_path = f"{path}/{file_id.as_py()}.csv"
                if not filesystem.get_file_info(final_path).is_file:
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(content.as_buffer())
                    filesystem.move(temp_path, final_path)
            yield batch.select(["file_id"])

    files_df.select("file_id", "content").mapInArrow(
        write_partition, "file_id long"
    ).write.format("noop").mode("append").save()
    return target.uri

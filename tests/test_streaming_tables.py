"""A streamed table may be one file, a folder of part files, or several pieces."""

from __future__ import annotations

import os

from shelfwise.streaming.sinks import stream_table


def test_files_folders_and_pieces_are_all_read(spark, workdir):
    ids = spark.range(10).repartition(2)
    ids.write.parquet(f"{workdir}/things.parquet")
    ids.write.parquet(f"{workdir}/things-2.parquet")
    ids.coalesce(1).write.parquet(f"{workdir}/other")
    (part,) = (f for f in os.listdir(f"{workdir}/other") if f.endswith(".parquet"))
    os.link(f"{workdir}/other/{part}", f"{workdir}/things-3.parquet")
    query = (
        stream_table(spark, workdir, "things", ids.schema).writeStream.format("parquet")
        .option("path", f"{workdir}/out").option("checkpointLocation", f"{workdir}/state").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert sorted(r[0] for r in spark.read.parquet(f"{workdir}/out").collect()) == sorted([*range(10)] * 3)

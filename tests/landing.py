"""Test helper for delivering input files to a streaming job, optionally with a simulated crash."""

import pytest

from tapewise.sources.logs import SCHEMAS, stream_log
from tests.helpers import make_df


class LandingFolder:
    """A streaming job's input directory. Each delivery restarts the job from its checkpoint."""

    def __init__(self, spark, tmp_path, table):
        self.spark = spark
        self.table = table
        self.folder = str(tmp_path / "landing")

    def deliver(self, job, rows):
        make_df(self.spark, rows, SCHEMAS[self.table]).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)
        return self.resume(job)

    def resume(self, job):
        return job.catch_up(stream_log(self.spark, self.folder, self.table))

    def deliver_and_crash(self, job, rows):
        """Crash after the batch's tables are written but before Spark commits it, so that it is replayed on restart."""

        def apply_then_crash(batch, apply=job.apply):
            apply(batch)
            raise InterruptedError("simulated stop")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="simulated stop"
        ):
            patch.setattr(job, "apply", apply_then_crash)
            self.deliver(job, rows)
        return self.resume(job)

"""Named notification jobs over a directory of input tables. Each writes to its own workspace."""

from pyspark.sql import DataFrame, SparkSession

from barwright.defaults import REFINE_JOB_NAME
from barwright.notifications.dead_letters import dead_letters
from barwright.notifications.dispatch import outcomes, write_refine_requests
from barwright.sources.tables import read_table
from barwright.sources.workspace import Workspace


def dispatch_upload_notifications(
    spark: SparkSession, sf_dir: str, job_name: str | None = REFINE_JOB_NAME
) -> DataFrame:
    """Request a refine run per valid upload message and return every delivery's outcome."""
    workspace = Workspace(spark, "dispatch")
    outcomes_df = outcomes(read_table(spark, sf_dir, "upload_notifications"))
    outcomes_df = workspace.store(outcomes_df, "outcomes")
    write_refine_requests(outcomes_df, job_name, workspace.path("refine_requests"))
    return outcomes_df.drop("sent_at")


def notification_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dead-letter invalid upload messages and records, and return their rejection reasons."""
    dead_letters_df = dead_letters(read_table(spark, sf_dir, "upload_notifications"))
    stored_df = Workspace(spark, "dead_letters").store(dead_letters_df, "dead_letters")
    return stored_df.drop("sent_at", "payload")

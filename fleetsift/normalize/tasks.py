"""Flatten remediation task versions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsift.functions import text
from fleetsift.settings import Settings

# The agent's task types and statuses.
SCRIPT_TASK = "RunScript"
OS_PATCH_TASK = "ApplyPublisherOperatingSystemVersionsPatchs"
WAITING = "Waiting"
SUCCEEDED = "Succeeded"
FAILED = "Failed"
PENDING_REBOOT = "PendingReboot"

TASK_COLUMNS = {
    "updated_nano": "bigint",
    "created_nano": "bigint",
    "task_id": "bigint",
    "endpoint_id": "bigint",
    "endpoint_hash": "string",
    "endpoint_name": "string",
    "endpoint_status": "string",
    "automation_id": "bigint",
    "automation_name": "string",
    "team_name": "string",
    "run_sequence": "string",
    "user_name": "string",
    "task_type": "string",
    "publisher_name": "string",
    "product": "string",
    "patch_name": "string",
    "patch_file_name": "string",
    "patch_description": "string",
    "patch_release_date": "bigint",
    "package_file_name": "string",
    "action_status": "string",
    "message": "string",
}


def task_columns(settings: Settings) -> dict[str, Column]:
    """Return the derived columns for a task version, replacing null strings with ``''``."""
    is_os_patch = F.col("task_type").contains(OS_PATCH_TASK)
    columns = {
        "user_name": F.concat(
            "task_user.first_name", F.lit(" "), "task_user.last_name"
        ),
        "product": F.when(is_os_patch, F.col("os_name")).otherwise(
            F.col("product_name")
        ),
        "package_file_name": F.lit(""),
        **_patch_columns(),
        **_outcome_columns(settings),
    }
    string_columns = [
        name for name, data_type in TASK_COLUMNS.items() if data_type == "string"
    ]
    return columns | {
        name: text.null_to_empty(columns.get(name, name)) for name in string_columns
    }


def _patch_columns() -> dict[str, Column]:
    """Return the patch columns, treating the whole patch struct as null if it has no name."""
    patch = F.when(F.isnotnull("patch.name"), F.col("patch"))
    return {
        "patch_name": patch["name"],
        "patch_file_name": patch["file_name"],
        "patch_description": text.scrub(
            patch["description"], text.PATCH_DESCRIPTION_REPLACEMENTS
        ),
        "patch_release_date": F.coalesce(patch["release_date"], "updated_ms"),
    }


def _outcome_columns(settings: Settings) -> dict[str, Column]:
    """Return the status and message columns.

    Script and activation tasks use task-level fields; patch tasks use their package's result.
    """
    task_type = F.col("task_type")
    is_script = task_type.contains(SCRIPT_TASK)
    is_activation = task_type.contains(settings.activation_task_type)
    has_package_result = F.isnotnull("package.status") & F.isnotnull("package.message")
    message = text.scrub(F.col("package.message"), text.TASK_MESSAGE_REPLACEMENTS)
    return {
        "action_status": F.when(is_script, F.col("task_status"))
        .when(is_activation, task_type)
        .when(has_package_result, F.col("package.status")),
        "message": F.when(is_script | is_activation, "").when(
            has_package_result, message
        ),
    }

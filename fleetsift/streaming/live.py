"""Registry of the streaming jobs that each maintain one live table."""

from fleetsift.streaming.incidents import (
    ImpersonationBursts,
    IncidentWindows,
    OpenFindings,
)
from fleetsift.streaming.tasks import PatchConfirmations, TaskProgress

LIVE_TABLE_JOBS = (
    TaskProgress,
    OpenFindings,
    IncidentWindows,
    ImpersonationBursts,
    PatchConfirmations,
)

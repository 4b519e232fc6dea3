"""Per-deployment and per-run configuration."""

import tomllib
from dataclasses import dataclass, field
from datetime import UTC, datetime


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Settings:
    """Business rules and the reference time for a run.

    Attributes:
        as_of: Reference time as a naive UTC datetime. Jobs never read the system clock directly.
        group_keywords: Uppercase business group keywords, matched against hostnames in order.
        default_group: Fallback group for hostnames that match no keyword.
        resolved_statuses: Lowercase statuses that mark a finding as closed.
        link_base: Base URL for vulnerability detail pages.
        activation_task_type: Task type that identifies agent activation tasks.
        deadline_days: Remediation deadline in days, keyed by vulnerability severity.
        default_deadline_days: Remediation deadline in days for any other severity.
    """

    as_of: datetime = field(default_factory=utc_now)
    group_keywords: tuple[str, ...] = ("KORVAL", "MEZTIN", "OLDRUN", "VESPIK")
    default_group: str = "OTROS"
    resolved_statuses: tuple[str, ...] = ("mitigated", "fixed", "patched", "resolved")
    link_base: str = "https://vulns.example/"
    activation_task_type: str = "ActivateAgent"
    deadline_days: dict[str, int] = field(
        default_factory=lambda: {"Critical": 7, "High": 14, "Medium": 30}, hash=False
    )
    default_deadline_days: int = 90

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Load settings from TOML keyed by attribute name, using defaults for missing keys."""
        overrides = tomllib.loads(text)
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )

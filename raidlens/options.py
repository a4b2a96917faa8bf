"""Analysis and load options that change results."""

from __future__ import annotations

from dataclasses import dataclass, replace

MS_PER_DAY = 86_400_000

# Difficulty labels used by the provider: 0 any, 1 LFR, 3 Normal, 4 Heroic, 5 Mythic.
DIFFICULTY_LABELS = {0: "All", 1: "LFR", 3: "Normal", 4: "Heroic", 5: "Mythic"}


@dataclass(frozen=True)
class Options:
    """Every parameter that changes a result, with the application's defaults.

    ``as_of_ms`` is the end of the rolling window; ``None`` means the time of
    the newest landed listing fetch, so a batch job over landed data behaves
    like a sync run at that moment. ``load_cap`` is the number of newest reports
    loaded per guild; ``None`` loads all.
    """

    days: int = 14
    as_of_ms: int | None = None
    max_reports: int = 40
    max_reports_all_time: int = 250
    exclude_zone_patterns: tuple[str, ...] = ("mythic+", "mythic plus")
    current_tier_only: bool = True
    tier_zone_ids: tuple[int, ...] = (46, 50)
    tier_active_days: int = 45
    raid_difficulty: int = 5
    load_cap: int | None = 250
    min_attendance_pct: float = 0.5
    early_death_cutoff: int = 3
    non_culpable_death_abilities: tuple[str, ...] = ("Terminate",)
    tracked_encounter_id: int = 3183
    tracked_ability_id: int = 1254076
    track_consumables: bool = True
    dedupe_overlapping_logs: bool = True
    sync_batch_size: int = 5
    schema_version: int = 3
    data_revision: int = 1

    def with_(self, **changes) -> "Options":
        return replace(self, **changes)


DEFAULT = Options()

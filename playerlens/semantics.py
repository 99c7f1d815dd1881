"""Conventions that decide what counts as play, mobile and "first days".

Two presets exist. ``DEFAULT`` is the current convention. ``LEGACY`` is the
older one still used by some reports: a narrower play test, an exclusive
first-days bound, mobile meaning "any channel but Internet", day counts and
seniority taken over rows of every type, and snapshot rows kept only when the
player has wagered.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

KEY = ("playerid", "customerid", "clientid")


@dataclass(frozen=True)
class Semantics:
    # Action types that count as play, compared with upper(type), untrimmed.
    play_types: tuple[str, ...] = ("SESSION", "WAGER", "WINNING")
    # First N days: s <= N (False) or s < N (True) for N >= 7. Day 0 and
    # days 0-1 are always s = 0 and s <= 1.
    first_days_exclusive: bool = False
    # "mobile": channel = 'Mobile'; "not_internet": channel <> 'Internet'.
    # A NULL channel matches neither.
    mobile: str = "mobile"
    # Whether day flags (active days, retention) and seniority need a play row.
    day_flags_need_play: bool = True
    # Gap KPIs keep rows with s < N - gap_bound_shift for the N-day horizon.
    gap_bound_shift: int = 0
    # Keep only snapshot rows with positive lifetime wager.
    snapshot_requires_wager: bool = False
    # Partition keys of the revenue windows; the player key by default.
    ggr_keys: tuple[str, ...] = KEY

    def with_(self, **changes) -> "Semantics":
        return replace(self, **changes)


DEFAULT = Semantics()

LEGACY = Semantics(
    play_types=("SESSION", "WAGER"),
    first_days_exclusive=True,
    mobile="not_internet",
    day_flags_need_play=False,
    gap_bound_shift=1,
    snapshot_requires_wager=True,
)

PRESETS = {"default": DEFAULT, "legacy": LEGACY}


def preset(name_or_semantics: "str | Semantics | None") -> Semantics:
    if name_or_semantics is None:
        return DEFAULT
    if isinstance(name_or_semantics, Semantics):
        return name_or_semantics
    try:
        return PRESETS[name_or_semantics]
    except KeyError:
        raise ValueError(f"unknown semantics preset {name_or_semantics!r}; use one of {sorted(PRESETS)}") from None

"""Study configuration: periods, conversion conditions and options.

All dates are inclusive calendar days compared with the date of
``event_time``.  The configuration is a frozen dataclass so that it can be
used as a cache key by :class:`pathcredit.plans.study.Study`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Periods:
    """Warm-up and main periods plus the look-back window for prior visitors.

    The warm-up removes users who were already converting when the study
    starts; touches in the warm-up still belong to journeys.
    """

    warm_start: dt.date = dt.date(2025, 3, 1)
    warm_end: dt.date = dt.date(2025, 3, 14)
    main_start: dt.date = dt.date(2025, 3, 15)
    main_end: dt.date = dt.date(2025, 4, 30)
    prior_days: int = 90

    def __post_init__(self) -> None:
        for name in ("warm_start", "warm_end", "main_start", "main_end"):
            object.__setattr__(self, name, _date(getattr(self, name)))
        self.validate()

    def validate(self) -> None:
        if not self.warm_start <= self.warm_end:
            raise ValueError("warm-up start must not be after its end")
        if not self.main_start <= self.main_end:
            raise ValueError("main period start must not be after its end")
        if not self.warm_end < self.main_start:
            raise ValueError("the warm-up must end before the main period starts")
        if self.prior_days < 0:
            raise ValueError("prior_days must be non-negative")

    @property
    def prior_start(self) -> dt.date:
        return self.warm_start - dt.timedelta(days=self.prior_days)


@dataclass(frozen=True)
class Conditions:
    """Which site activities count as conversions.

    ``None`` means "no condition".  A row's empty or null activity type or
    sub-type is resolved through the activity category lookup before the
    comparison; comparisons are exact and case-sensitive.
    """

    activity_ids: tuple[str, ...] | None = None
    types: tuple[str, ...] | None = None
    sub_types: tuple[str, ...] | None = ("purchase",)
    ignore_event: int | None = None


@dataclass(frozen=True)
class StudyConfig:
    """Everything that decides the rows of a study.

    ``how`` is ``'left'`` (unmapped placements become ``Other``) or
    ``'inner'`` (they are dropped).  ``mapping`` chooses the channel route:
    ``'placement'``, ``'keyword'``, ``'keyword_placement'`` or
    ``'placement_site'``.

    Who is studied: ``business_lines`` (report names; all when empty) and
    ``user_fraction`` (a seeded share of users, drawn on every log alike).

    What journeys hold: touches of ``dropped_sub_channels`` are left out, a
    converter's last touches in ``relabelled_sub_channels`` count as
    impressions, and ``max_touches`` bounds the rows per user, label and kind;
    ``max_sampled_touches`` does so in the model sample only.

    Which journeys the model sees, by ``sample_mode``: ``'ratio'`` (about
    ``sample_ratio`` non-converters per converter), ``'exact_ratio'``,
    ``'limit'`` (at most ``max_converters`` and ``max_non_converters``; converter
    tables follow this sample) or ``'all'``.

    With ``revenue_option='revenue_in_costs'`` the reports take revenue from
    the cost file.
    """

    periods: Periods = field(default_factory=Periods)
    conditions: Conditions = field(default_factory=Conditions)
    advertiser_ids: tuple[int, ...] | None = None
    campaign_ids: tuple[int, ...] | None = None
    mapping: str = "placement"
    match_col: str = "search_campaign"
    how: str = "left"
    business_lines: tuple[str, ...] = ()
    user_fraction: float = 1.0
    dropped_sub_channels: tuple[str, ...] = ()
    relabelled_sub_channels: tuple[str, ...] = ()
    max_touches: int | None = None
    max_sampled_touches: int | None = None
    sample_mode: str = "ratio"
    max_converters: int = 50_000
    max_non_converters: int = 500_000
    sample_ratio: float = 20.0
    sample_seed: int = 42
    click_cutoff: int = 5
    imp_cutoff: int = 250
    count_cap: int = 100
    gateway_sub_channels: tuple[str, ...] = ()
    max_iter: int = 500
    credit_rule: str = "default"
    revenue_option: str = "revenue_per_conv"
    revenue_value: float = 0.0

    def __post_init__(self) -> None:
        if self.how not in ("left", "inner"):
            raise ValueError("how must be 'left' or 'inner'")
        if self.mapping not in ("placement", "keyword", "keyword_placement", "placement_site"):
            raise ValueError(f"unknown mapping {self.mapping!r}")
        if self.match_col not in ("search_campaign", "search_ad_group", "keyword_id"):
            raise ValueError(f"unknown match_col {self.match_col!r}")
        if self.sample_mode not in ("ratio", "exact_ratio", "limit", "all"):
            raise ValueError(f"unknown sample_mode {self.sample_mode!r}")
        if not 0 < self.user_fraction <= 1:
            raise ValueError("user_fraction must be above 0 and at most 1")
        if any(n is not None and n < 1 for n in (self.max_touches, self.max_sampled_touches)):
            raise ValueError("a bound on touches must be positive")
        if self.sample_ratio <= 0:
            raise ValueError("sample_ratio must be positive")
        if self.credit_rule not in ("default", "even"):
            raise ValueError("credit_rule must be 'default' or 'even'")
        if self.revenue_option not in ("revenue_per_conv", "first_revenue", "total_revenue", "revenue_in_costs"):
            raise ValueError(f"unknown revenue option {self.revenue_option!r}")

    def with_(self, **changes) -> "StudyConfig":
        return replace(self, **changes)

"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for the job it states. ``{{clean}}`` in a file stands for
the common table expression of the clean hourly panel (``clean_readings.sql``),
``{{kept_draws}}`` for the kept posterior draws (``kept_draws.sql``) and
``{{fit_frame}}`` for imported fits' median parameters applied to the daily
frame (``fit_frame.sql``) and ``{{fit_sigma}}`` for their daily latent
covariance (``fit_sigma.sql``). ``{{holdout_all}}`` and ``{{baseline_benchmark_all_scenarios}}``
stand for those whole statements.
The statements read views named after the input tables.
"""

from __future__ import annotations

from importlib import resources

_FRAGMENTS = ["clean_readings", "kept_draws", "daily_frame", "fit_frame", "fit_sigma"]


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in _FRAGMENTS)


def reference_sql(name: str) -> str:
    text = _read(name)
    for whole in ("holdout_all", "baseline_benchmark_all_scenarios"):
        text = text.replace(f"{{{{{whole}}}}}", _read(whole).strip())
    for fragment, tag in [("clean_readings", "{{clean}}"), ("kept_draws", "{{kept_draws}}"),
                          ("daily_frame", "{{daily_frame}}"), ("fit_frame", "{{fit_frame}}"),
                          ("fit_sigma", "{{fit_sigma}}")]:
        if tag in text:
            text = text.replace(tag, _read(fragment).strip())
    return text

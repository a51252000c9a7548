"""Settings shared by the profiling jobs.

Two presets mirror the two original jobs: the CSV job measures squared
Euclidean distances and sweeps k over 2..9, the cell-table job measures
plain Euclidean distances and sweeps k over 2..5 with up to 300
iterations.  The remaining constants (IQR factor 1.5, variance target
0.65, minimum cluster size 10, threshold factor alpha 1.5) are the same
for both.  Null feature values are filled with the column median by
default; ``on_missing`` can instead fill zeros or fail the job.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ProfileSettings:
    ks: tuple[int, ...] = tuple(range(2, 10))
    metric: str = "squared"          # "squared" or "euclidean"
    max_iter: int = 20
    iqr_factor: float = 1.5
    variance: float = 0.65
    min_density: int = 10
    alpha: float = 1.5
    on_missing: str = "median"       # "median", "zero" or "error" for null features
    estimate_silhouette: bool = False   # Euclidean silhouettes in linear time, within 0.02, instead of over all pairs

    def with_(self, **changes) -> "ProfileSettings":
        return replace(self, **changes)


SQUARED = ProfileSettings()
EUCLIDEAN = ProfileSettings(ks=tuple(range(2, 6)), metric="euclidean", max_iter=300)

"""Track the status of a warehouse's latest build or refresh and validate it before reads or updates."""

from __future__ import annotations

from tillhouse.sources.storage import Warehouse

CHECK_RESULTS_TABLE = "check_results"
_BUILD_NOTES = "build"


class BuildFailedError(RuntimeError):
    """A table failed its checks or was not built."""


def record_build_progress(
    warehouse: Warehouse, source_dir: str | None, has_whole_star: bool
) -> None:
    """Note which folder the latest build reads, and whether it has got as far as the fact."""
    warehouse.write_note(
        _BUILD_NOTES,
        "progress",
        {"source": source_dir, "has_whole_star": has_whole_star},
    )


def require_passed_build(warehouse: Warehouse) -> None:
    """Raise unless the warehouse's latest build completed and passed every check."""
    build_result = warehouse.note(CHECK_RESULTS_TABLE, "verdict")
    if build_result is None:
        raise BuildFailedError(f"No build has finished in {warehouse.root}.")
    if build_result["problems"]:
        raise BuildFailedError(
            f"Build {build_result['build_id']}: {'; '.join(build_result['problems'])}"
        )


def require_complete_star(warehouse: Warehouse) -> None:
    """Raise unless one build wrote all staging, dimension and fact tables. Otherwise they may be inconsistent."""
    if not _read_build_progress(warehouse).get("has_whole_star"):
        raise BuildFailedError(
            f"The last build in {warehouse.root} did not get as far as the fact."
        )


def require_source(warehouse: Warehouse, data_dir: str) -> None:
    """Raise unless the warehouse was built from `data_dir`."""
    source_dir = _read_build_progress(warehouse).get("source")
    if source_dir is None or source_dir.rstrip("/") != data_dir.rstrip("/"):
        raise BuildFailedError(
            f"{warehouse.root} was built from {source_dir or 'other lines'}, not from {data_dir}."
        )


def _read_build_progress(warehouse: Warehouse) -> dict:
    return warehouse.note(_BUILD_NOTES, "progress") or {}

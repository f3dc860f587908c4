"""Identify expired folders that are no longer read. Deleting them is left to the storage administrator."""

from collections.abc import Iterator
from datetime import datetime

from ledgerloom.storage.folders import Folder
from ledgerloom.storage.scratch import get_scratch_root
from ledgerloom.storage.tables import VersionedTable
from ledgerloom.storage.warehouse import FACT_MODEL, Warehouse


def find_expired(
    warehouse: Warehouse, cutoff: datetime
) -> Iterator[tuple[str, Folder]]:
    """Yield ``(reason, folder)`` for each folder that became obsolete before ``cutoff``."""
    root = warehouse.root
    fact_table = warehouse.model(FACT_MODEL)
    fact_lineage = fact_table.current().notes if fact_table.exists() else {}
    referenced_versions = {
        name
        for source in ("invoices", "organizations")
        for name in fact_lineage.get(source, ())
    }
    for layer, name in root.find("{core,staging,raw,marts}/*"):
        table = VersionedTable(root / layer / name)
        old_versions = [
            version
            for version in table.versions()
            if version.folder.changed_at() < cutoff
        ]
        for version in old_versions[:-1]:
            if version.folder.name not in referenced_versions | {
                version_name
                for *_, version_name in old_versions[-1].notes.get("kept", ())
            }:
                changes_folder = table.folder / f"changes-to-{version.folder.name}"
                yield from (
                    ("replaced", folder)
                    for folder in (version.folder, changes_folder)
                    if folder.exists()
                )
    for layer, job, name in root.find("streams/*/*"):
        table = root / layer / job / name
        start_ids = sorted(
            int(dir_name.removeprefix("from-")) for (dir_name,) in table.find("from-*")
        )
        compacted_folders = (table / f"from-{start_id}" for start_id in start_ids[:-2])
        yield from (
            ("compacted", folder)
            for folder in compacted_folders
            if folder.changed_at() < cutoff
        )
    scratch_root = get_scratch_root(root.spark)
    temp_folders = (scratch_root / name for (name,) in scratch_root.find("*"))
    yield from (
        ("scratch", folder)
        for folder in temp_folders
        if folder.uri != root.uri and folder.changed_at() < cutoff
    )

"""Find table folders that can be deleted. Deletion itself is left to the storage system's retention job."""

from tillhouse.sources.tables import Table


def find_unused_folders(table: Table, keep_versions: int = 7) -> list[str]:
    """Return write folders not referenced by the last ``keep_versions`` versions of the table or its side tables.

    An in-progress write also appears unused, so only call this when no job is writing to the table.
    """
    if keep_versions < 1:
        raise ValueError("the current version has to be kept")
    referenced_folders = [
        f"{folder}/"
        for referencing_table in (
            table,
            *[
                table.side_table(name.removeprefix("_"))
                for name in table.root.names("_*")
            ],
        )
        for version in referencing_table.history(keep_versions)
        for folder in (*version.folders, *version.change_sets)
    ]
    write_uris = [f"{table.data.uri}/{name}" for name in table.data.names("write=*")]
    return [
        uri
        for uri in write_uris
        if not any(folder.startswith(f"{uri}/") for folder in referenced_folders)
    ]

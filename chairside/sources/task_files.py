"""Access the cluster's file system from Python tasks, where the Hadoop client is unavailable."""

from pyarrow import fs

from chairside.session import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path, which is not URL-encoded, to an Arrow file system and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    authority, _, path = rest.lstrip("/").partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{path}"

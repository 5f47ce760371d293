"""Reading inputs and keeping job state in a shared folder."""

from dimforge.sources.tables import read_table
from dimforge.sources.storage import Workspace, checkpoint_root

__all__ = ["Workspace", "checkpoint_root", "read_table"]

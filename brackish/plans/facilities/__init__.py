"""Process discharge permits, which are delivered as weekly full snapshots."""

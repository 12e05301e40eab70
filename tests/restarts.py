"""Simulate a streaming job crash for checkpoint recovery tests."""

from pathlib import Path


def delete_last_commit(state_dir: Path) -> None:
    """Delete the latest commit file to simulate a crash between a batch's writes and its commit."""
    commits_dir = state_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

"""DataFrame -> DataFrame operators over timelines, the score log and dimensions."""

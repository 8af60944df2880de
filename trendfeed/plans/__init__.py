"""Named jobs over a folder of stored tables.

Each job takes a session and the folder holding ``chart_polls.parquet``,
``trend_messages.parquet`` and ``trend_observations.parquet`` and returns a DataFrame.
Jobs whose work includes writing (a table, a topic, a quarantine) perform the write
in a fresh folder under the session's checkpoint folder and return what was written,
read back.
"""

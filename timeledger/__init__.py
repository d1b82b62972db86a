"""timeledger: calendar time tracking on Spark.

Landed calendar-service responses (directory pages, mailbox settings, event
pages) are read, normalised, validated and merged into three stored tables
(events, categories and the links between them). Reports such as the day
overview of minutes per mailbox, organiser, day, project and activity are
plain DataFrame plans over those tables.

Every public function takes and returns DataFrames; nothing collects event
data to the driver.
"""

from timeledger.settings import RunSettings, DEFAULT_RUN

__all__ = ["RunSettings", "DEFAULT_RUN"]

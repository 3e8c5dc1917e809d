SELECT * EXCLUDE (broken), broken AS reject_reasons FROM checked_items

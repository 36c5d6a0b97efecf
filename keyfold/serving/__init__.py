"""The serving layer: live tables and their backups, key lookups, and the relational serving database."""

"""DataFrame operators over order headers and keyed status logs."""

"""Read-only reports, audits, estimates and models over trips and rides."""

"""Command-line interface: ``python -m emberfit <command>`` runs a job on files and directories."""

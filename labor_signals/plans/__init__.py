"""Scheduled refresh jobs that load the feeds, validate the tables and publish the marts."""

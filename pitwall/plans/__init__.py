"""The championship jobs as DataFrame plans over `pitwall.sources.Tables`."""

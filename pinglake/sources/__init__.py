"""Readers and writers at the edges: tables, request landings, message
topics, JSON Lines exports, the raw/treated/final lake layers and JDBC."""

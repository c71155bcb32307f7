"""Inputs and outputs: table readers with explicit schemas, text scan, text sink."""

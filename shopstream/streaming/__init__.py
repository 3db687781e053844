"""The jobs over feeds read as streams: watermarks, windowed state, stateful
processors, exactly-once sinks and checkpoints."""

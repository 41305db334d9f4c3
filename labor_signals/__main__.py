from labor_signals.cli import main

raise SystemExit(main())

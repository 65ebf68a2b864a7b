from tripyard.cli import main

raise SystemExit(main())

from linemill.jobs.cli import main

main()

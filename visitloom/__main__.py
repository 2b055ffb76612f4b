from visitloom.cli import main

main()
